CASE WHEN isinf(v) AND v > 0 THEN 'Infinity' WHEN isinf(v) THEN '-Infinity' WHEN isnan(v) THEN 'NaN'
     ELSE format('{:.2f}', v + 0.0) END
