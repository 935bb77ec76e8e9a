"""How far the sources of a language differ in the terms they use, and by which terms.

Each source has a share for every term, smoothed so that no share is zero. The distance of one source
from another is a chi-square sum over all terms of the language. It comes from a sparse product:
each source walks its terms through a term-major index and adds what it shares with every other
source to one dense row of sums. Terms that one or both sources lack are not walked. Their shares are
the same few numbers over and over, so sums over these correct the row. All arithmetic is in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.distinct import ranges
from ticklake.llm.words import NOT_LETTERS, Words, read_words
from ticklake.session import work_dir

SCALE = 1_000_000_000
MIN_DOCS = 3
TOP = 200
BLOCK_ROWS = 200_000
_COUNTS = "lang string, source string, term string, n long, docs long"


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given stretches of UTF-8 bytes as a string column."""
    offsets = np.r_[0, np.cumsum(end - start)].astype(np.int64)
    picked = data[ranges(start, end - start)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(picked)).cast(pa.string())


def _slice_counts(words: Words, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents for each term of each group in a slice of texts."""
    hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    of_text, n = np.unique(words.text_of(slice(None)) * len(hashes) + which, return_counts=True)
    text, which = np.divmod(of_text, max(len(hashes), 1))
    of_group, place = np.unique(group[words.first_text + text] * len(hashes) + which, return_inverse=True)
    found, which = np.divmod(of_group, max(len(hashes), 1))
    terms = _strings(words.data, words.start[first[which]], words.end[first[which]])
    return found, terms, np.bincount(place, n, len(found)).astype(np.int64), np.bincount(place, minlength=len(found))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (batch[name].dictionary_encode() for name in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * max(len(source.dictionary), 1) + source.indices.to_numpy()
        for words in read_words(batch["text"], lower=True, separator=NOT_LETTERS):
            if len(words.hash):
                found, terms, n, docs = _slice_counts(words, group)
                langs, sources = np.divmod(found, len(source.dictionary))
                columns = [lang.dictionary.take(pa.array(langs)), source.dictionary.take(pa.array(sources)), terms, pa.array(n), pa.array(docs)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents that have the term.

    Terms are runs of letters; every character beyond ASCII counts as one, and only A-Z become lower
    case. Texts are cut into terms whole, and counts are summed before the shuffle.
    """
    found = docs.mapInArrow(_count, _COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> str:
    """SQL for the smoothed share of a term in parts of SCALE; the product may not fit 64 bits."""
    return f"(1 + (CAST({n} + 1 AS DECIMAL(19, 0)) * {SCALE}) div CAST(greatest({total}, 1) AS DECIMAL(19, 0)))"


def _gap(p: str, q: str) -> str:
    """SQL for what a term with share `p` here and `q` there adds to the distance."""
    return f"((({p}) - ({q})) * (({p}) - ({q})) div ({q}))"


def _shared_terms(key: tuple, rows: pa.Table) -> pa.Table:
    """What terms that two sources share add to their distance, beyond the baselines.

    `rows` is a block of the term-major index of one language: term, source number, its share, and the
    share it has of terms it lacks.
    """
    term = rows["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term = term[order]
    source, share, base = (rows[name].to_numpy()[order] for name in ("number", "p", "base"))
    starts = np.searchsorted(term, np.arange(term[-1] + 2))
    width = int(source.max()) + 1
    by_source = np.argsort(source, kind="stable")
    cuts = np.searchsorted(source[by_source], np.arange(width + 1))

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    out = []
    for number in range(width):
        own = by_source[cuts[number] : cuts[number + 1]]
        if not len(own):
            continue
        size = starts[term[own] + 1] - starts[term[own]]
        peers = ranges(starts[term[own]], size)
        mine, my_base = np.repeat(share[own], size), base[own[0]]
        more = gap(mine, share[peers]) - gap(mine, base[peers]) - gap(my_base, share[peers]) + gap(my_base, base[peers])
        sums = np.zeros(width, np.int64)
        np.add.at(sums, source[peers], more)
        met = np.flatnonzero(np.bincount(source[peers], minlength=width))
        met = met[met != number]
        out.append(pa.table({"number": np.full(len(met), number, np.int32), "peer": met.astype(np.int32), "value": sums[met]}))
    found = pa.concat_tables(out)
    return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))


def _describe_groups(docs: DataFrame, index: DataFrame) -> DataFrame:
    """One row per language and source, numbered within the language, with sums over its terms.

    `sizes` counts its terms by share, `own` all of them; `terms` and `lang_total` are the language's.
    """
    kept = index.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.countDistinct("term").alias("terms"))
    sizes = index.groupBy("lang", "source", "n").agg(F.count("*").alias("times")).groupBy("lang", "source")
    sizes = sizes.agg(
        F.sum(F.col("n") * F.col("times")).alias("total"), F.sum("times").alias("own"), F.collect_list(F.struct("n", "times")).alias("sizes")
    )
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = groups.fillna(0, ["total", "own", "terms", "lang_total"]).withColumn("total", F.col("total") + F.col("terms"))
    shares = f"transform(coalesce(sizes, array()), s -> struct(s.times AS times, {_share('s.n', 'total')} AS p))"
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return groups.withColumns({"number": number, "base": F.expr(_share("0", "total")), "sizes": F.expr(shares)})


def _baselines(groups: DataFrame) -> DataFrame:
    """(lang, number, peer, value): distances as if no two sources had a term in common."""
    peers = groups.select("lang", F.col("number").alias("peer"), F.col("own").alias("peer_own"), F.col("base").alias("peer_base"))
    pairs = groups.join(peers, "lang").where("number != peer")
    lacked = f"(terms - own - peer_own) * {_gap('base', 'peer_base')}"
    here = f"aggregate(sizes, 0L, (v, s) -> v + s.times * {_gap('s.p', 'peer_base')}) + {lacked}"
    there = f"aggregate(sizes, 0L, (v, s) -> v + s.times * {_gap('peer_base', 's.p')})"
    both = f"inline(array(struct(number, peer, {here} AS value), struct(peer AS number, number AS peer, {there} AS value)))"
    return pairs.select("lang", F.expr(both))


def _distances(index: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language."""
    rows = index.join(groups, ["lang", "source"]).select(
        "lang", (F.xxhash64("term") % blocks).alias("block"), "term", "number", F.expr(_share("n", "total")).alias("p"), "base"
    )
    shared = rows.groupBy("lang", "block").applyInArrow(_shared_terms, "lang string, number int, peer int, value long")
    sums = shared.unionByName(_baselines(groups)).groupBy("lang", "number", "peer")
    sums = sums.agg(F.sum(F.col("value").cast("decimal(38, 0)")).cast("long").alias("value"))
    names = groups.select("lang", "number", "source")
    named = sums.join(names, ["lang", "number"]).drop("number")
    return named.join(names.toDF("lang", "peer", "item"), ["lang", "peer"]).select("lang", "source", "item", "value")


def audit_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): distances between sources, and telling terms.

    `part` is `pair` for the distance of a source from each other one of its language, and `term` for
    the TOP terms that it uses more than its language does. Terms need MIN_DOCS documents of the
    language; all sources and languages that occur take part, also without terms. A null lang, source
    or text reads as empty, repeated rows count each, texts of any length are read whole, other columns
    are ignored, and an empty table gives no rows. Equal values are ranked by the item's bytes.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "divergence")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns({"in_docs": F.sum("docs").over(of_term), "in_lang": F.sum("n").over(of_term)})
    index = written("index", counts.where(F.col("in_docs") >= MIN_DOCS).select("lang", "term", "source", "n", "in_lang"))
    groups = written("groups", _describe_groups(docs, index))

    pairs = _distances(index, groups, index.count() // BLOCK_ROWS + 1).withColumn("part", F.lit("pair"))
    shares = index.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.expr(_share("n", "total")).alias("p"), F.expr(_share("in_lang", "lang_total + terms")).alias("q")
    )
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_gap("p", "q")).alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = terms.withColumn("rank", rank).where(F.col("rank") <= TOP)
    return pairs.withColumn("rank", rank).unionByName(top).select("lang", "source", "part", "item", "value", "rank")


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
