CASE WHEN regexp_matches(et, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$')
     THEN try_cast(CASE WHEN regexp_matches(et, '(Z|[+-]\d{2}:?\d{2})$') THEN et ELSE et || '+00:00' END AS TIMESTAMPTZ)
END
