"""How far the wording of sources differs within a language, and by which terms.

One ``CountVectorizer`` per language turns documents into sparse vectors over every term that
enough documents hold. The vectors are summed per source. Two sources are then compared on the
terms that both hold; what terms of only one of them, or of neither, contribute depends on nothing but
their count, so it comes from each source's histogram of counts.

``CountVectorizer`` gathers its vocabulary in the driver and sends it to all tasks. So that this
stays bounded, a language with more than ``VOCABULARY`` different terms is counted in several
shares of its terms, one after the other.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specflow.llm.tables import stored
from specflow.session import scratch_path

#: For each byte of UTF-8: itself, A to Z in lower case, and 0 for all else in ASCII, which separates terms.
LETTERS = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)], np.uint8)
SLICE_BYTES = 4 << 20  # text that is split at a time; longer documents are taken alone
VOCABULARY = 2_000_000  # different terms of a language that are counted at once
PROBE = 256  # one term in so many is counted to tell how many there are
SCALE = 1_000_000_000
GROUP = ["lang", "source"]


def split_terms(texts: pa.Array) -> pa.Array:
    """All terms of each text, and one empty term, which gives every document something to count."""
    texts = texts.cast(pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(ends[0], ends[-1], SLICE_BYTES)), [0, len(texts)]))
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    parts = [_split(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a]) for a, b in zip(cuts, cuts[1:])]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))


def _split(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Terms of the texts that lie behind one another in ``data``, cut at ``ends``."""
    letters = LETTERS[data]
    inside = letters > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    starts = ends[:-1][ends[:-1] < len(data)]
    new[starts] = inside[starts]
    first = np.flatnonzero(new)
    kept = letters[inside]
    at = np.append(np.cumsum(inside, dtype=np.int32)[first] - 1, len(kept)).astype(np.int32)
    terms = np.searchsorted(first, ends)  # before each text
    at = np.insert(at, terms[1:], at[terms[1:]])  # the empty terms
    words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(kept))
    return pa.ListArray.from_arrays(pa.array((terms + np.arange(len(terms))).astype(np.int32)), words)


def _of_share(terms: str, share: int, shares: int) -> Column:
    return F.filter(terms, lambda t: F.pmod(F.xxhash64(t), F.lit(shares)) == share)


def term_counts(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """``(lang, source, term, count)`` of the terms that at least ``min_docs`` documents of a language hold."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "document-terms")
    language = F.concat(F.lit("x"), F.hex("lang")).alias("language")  # any name, as a folder
    terms = F.arrow_udf(split_terms, "array<string>")
    tokens = docs.select(*GROUP, language, terms("text").alias("terms")).withColumn("probe", _of_share("terms", 0, PROBE))
    tokens.write.partitionBy("language").parquet(path)
    words = spark.read.schema("lang string, source string, terms array<string>, probe array<string>, language string").parquet(path)
    enough = {r[0] for r in words.groupBy("language").count().where(F.col("count") >= min_docs).collect()}
    sizes = words.select("language", F.explode_outer("probe").alias("term")).groupBy("language").agg(F.approx_count_distinct("term", 0.02) * PROBE).collect()
    found = []
    for language, size in sizes:
        shares = max(1, -(-size // VOCABULARY))
        for share in range(shares if language in enough else 0):
            own = words.where(F.col("language") == language)
            if shares > 1:
                own = own.withColumn("terms", F.array_append(F.array_remove(_of_share("terms", share, shares), ""), F.lit("")))
            found.append(scratch_path(spark, "term-counts"))
            _count_terms(own, min_docs).write.parquet(found[-1])
    schema = "lang string, source string, term string, count long"
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def _count_terms(words: DataFrame, min_docs: int) -> DataFrame:
    """Sum the documents' sparse count vectors per source."""
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs), vocabSize=2**31 - 1).fit(words)
    path = scratch_path(words.sparkSession, "vocabulary")
    model.save(path)
    vocabulary = words.sparkSession.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("index", "term")).where("term <> ''")
    vector = F.unwrap_udt("vector")
    cells = F.explode(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("value"))).alias("cell")
    sums = model.transform(words).select(*GROUP, cells).groupBy(*GROUP, F.col("cell.index").alias("index")).agg(F.sum("cell.value").cast("long").alias("count"))
    return sums.join(vocabulary, "index").select(*GROUP, "term", "count")


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, at least 1; only the largest counts need decimals to stay exact."""
    return F.expr(f"""1 + CASE WHEN {count} < 9000000000 THEN ({count} + 1) * {SCALE} div greatest({total} + terms, 1)
                      ELSE CAST({count} + 1 AS DECIMAL(19, 0)) * {SCALE} div greatest({total} + terms, 1) END""")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    """Items of each source by descending value."""
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for ``docs(text, lang, source)``.

    A source's share p of a term is (count + 1) / (all its terms + vocabulary of its language),
    in billionths plus one. Part ``pair`` holds the chi-square distance, the sum of
    (p - q)^2 / q over the vocabulary, from each other source ``item`` of the language with
    shares q. Part ``term`` holds the ``top_terms`` terms that the source uses more than its
    language as a whole, by their part in the same distance from the language.

    A term is a run of letters; A to Z are lower-cased. The vocabulary of a language are the terms
    in at least ``min_docs`` of its documents. Null counts as empty text, and as a language
    or source without a name. A language without a vocabulary has distances of 0.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)])
    by_term = stored(term_counts(docs, min_docs).groupBy("lang", "term").agg(
        F.sum("count").alias("whole"), F.array_sort(F.collect_list(F.struct("source", "count"))).alias("held")), "term-sources")
    whole = by_term.groupBy("lang").agg(F.sum("whole").alias("whole_total"), F.count("*").alias("terms"))
    used = by_term.select("lang", "term", "whole", F.inline("held"))
    totals = used.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    sources = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(whole, "lang", "left").fillna(0, ["total", "whole_total", "terms"])
    sources = stored(sources.withColumn("p0", _share("0", "total")), "source-totals")  # p0: share of a term that the source lacks
    shares = used.join(sources, GROUP).select(*GROUP, F.col("term").alias("item"), _share("count", "total").alias("p"), _share("whole", "whole_total").alias("q"))
    terms = shares.where("p > q").select(*GROUP, "item", _gap("p", "q").alias("value"))
    return _ranked(_distances(by_term, sources), "pair").unionByName(_ranked(terms, "term").where(F.col("rank") <= top_terms))


def _distances(by_term: DataFrame, sources: DataFrame) -> DataFrame:
    """``value`` for each two sources of a language: first as if both lacked every term, then put
    right for the terms of one of them and for those of both. Rare terms, the bulk of every
    vocabulary, are mostly held alike by the same sources, and are compared once for all."""
    alike = by_term.groupBy("lang", "held").agg(F.count("*").alias("n"))
    left = sources.select(*GROUP, "total", "terms", "p0")
    right = left.select("lang", *[F.col(c).alias(n) for c, n in (("source", "item"), ("total", "item_total"), ("p0", "q0"))])
    pairs = left.join(right, "lang").where("source <> item")
    one = alike.select("lang", "n", F.inline("held")).groupBy(*GROUP, "count").agg(F.sum("n").alias("n"))
    p, q, neither = _share("count", "total"), _share("other", "item_total"), _gap("p0", "q0")
    both = (alike.select("lang", "n", "held", F.inline("held")).select("lang", "n", "source", "count", F.inline("held").alias("item", "other"))
            .where("source <> item").groupBy(*GROUP, "item", "count", "other").agg(F.sum("n").alias("n")))
    parts = [pairs.select(*GROUP, "item", (F.col("terms") * neither).alias("value")),
             pairs.join(one, GROUP).withColumn("p", p).select(*GROUP, "item", (F.col("n") * (_gap("p", "q0") - neither)).alias("value")),
             pairs.join(one.select("lang", F.col("source").alias("item"), F.col("count").alias("other"), "n"), ["lang", "item"]).withColumn("q", q)
             .select(*GROUP, "item", (F.col("n") * (_gap("p0", "q") - neither)).alias("value")),
             pairs.join(both, [*GROUP, "item"]).withColumns({"p": p, "q": q}).select(
                 *GROUP, "item", (F.col("n") * (_gap("p", "q") - _gap("p", "q0") - _gap("p0", "q") + neither)).alias("value"))]
    return reduce(DataFrame.unionByName, parts).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


AUDIT_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), t AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d
), kept AS (SELECT lang, term FROM t GROUP BY lang, term HAVING count(DISTINCT doc) >= 3),
n AS (SELECT lang, source, term, count(*) AS n FROM t GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM d),
p AS (
  SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(n, 0) + 1)) // (sum(coalesce(n, 0)) OVER w + count(*) OVER w)::HUGEINT AS p,
         sum(coalesce(n, 0)) OVER (PARTITION BY g.lang, k.term) AS whole
  FROM groups g JOIN kept k USING (lang) LEFT JOIN n USING (lang, source, term) WINDOW w AS (PARTITION BY g.lang, g.source)
), q AS (
  SELECT *, 1 + (1000000000::HUGEINT * (whole + 1)::HUGEINT)
                // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang, source))::HUGEINT AS q FROM p
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM q WHERE n > 0 AND p > q
), ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM parts)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 200"""
