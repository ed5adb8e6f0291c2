"""How far the word use of a language's sources lies apart.

Each source's smoothed shares of a language's common terms are compared with those of the
other sources and of the whole language, in exact integers.

Terms are counted as numbers. One of up to 8 bytes is packed into a 64-bit word, one of up
to 16 into two; these are radix-sorted and equal neighbours counted as runs. Longer terms
are sorted as bytes in buckets of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.llm.storage import stored

#: Bytes of text whose terms are sorted at once.
CHUNK_BYTES = 16_000_000
UNIT = 1_000_000_000
SMOOTHING = 5


def radix_order(words: list):
    """The stable order of rows by unsigned 64-bit ``words``, the first one leading.

    Sixteen bits at a time from the last digit on, for which numpy has a radix sort.
    """
    import numpy as np

    order = None
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.size and (digit == digit[0]).all():
                continue
            digit = digit if order is None else digit[order]
            step = np.argsort(digit, kind="stable")
            order = step if order is None else order[step]
    return np.arange(len(words[0])) if order is None else order


def _runs(changed, docs, groups):
    """First row, group, rows and documents of each run of equal terms of one group."""
    import numpy as np

    group = groups[docs]
    begins = changed.copy()
    begins[1:] |= group[1:] != group[:-1]
    new_doc = begins.copy()
    new_doc[1:] |= docs[1:] != docs[:-1]
    first = np.flatnonzero(begins)
    return first, group[first], np.diff(np.append(first, len(docs))), np.add.reduceat(new_doc, first, dtype=np.int64)


def term_runs(texts: list[bytes], groups) -> Iterator[tuple]:
    """Terms with their group, occurrences and documents, from texts in the order of ``groups``.

    A term is a run of ASCII letters and bytes from 0x80 on, with A-Z in lower case.
    """
    import numpy as np

    letter = np.arange(256, dtype=np.uint8)
    letter[65:91] += 32
    letter[:65], letter[91:97], letter[123:128] = 0, 0, 0
    groups = np.asarray(groups)
    text = letter[np.frombuffer(b"\0" + b"\0".join(texts) + b"\0", np.uint8)]
    edges = np.flatnonzero((text[1:] != 0) != (text[:-1] != 0)) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return
    text = np.concatenate([text, np.zeros(2 * int(sizes.max()) + 16, np.uint8)])
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    docs = np.searchsorted(ends, starts, side="right").astype(np.int32)
    # eight bytes from any place on, as a number that sorts like them
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    kept = np.array([0] + [(1 << 64) - (1 << (64 - 8 * n)) for n in range(1, 9)], np.uint64)

    low = 0
    while low < sizes.max():
        width = 8 if low == 0 else 2 * low
        chosen = np.flatnonzero((sizes > low) & (sizes <= width))
        low = width
        if not len(chosen):
            continue
        at, size, doc = starts[chosen], sizes[chosen], docs[chosen]
        changed = np.ones(len(chosen), bool)
        if width <= 16:
            packed = [
                words[at + k].astype(np.uint64) & kept[np.clip(size - k, 0, 8)] for k in range(0, width, 8)
            ]
            order = radix_order(packed)
            packed = [p[order] for p in packed]
            changed[1:] = np.logical_or.reduce([p[1:] != p[:-1] for p in packed])
            terms = np.stack(packed, axis=1).astype(">u8").view(f"S{width}").ravel()
        else:
            terms = np.ndarray(len(text) - width + 1, f"S{width}", text, strides=(1,))[at]
            terms.view(np.uint8).reshape(-1, width)[np.arange(width) >= size[:, None]] = 0
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            changed[1:] = terms[1:] != terms[:-1]
        first, group, rows, n_docs = _runs(changed, doc[order], groups)
        yield terms[first].tolist(), group, rows, n_docs


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and n_docs, from the columns lang, source and text."""
    names = ["lang", "source", "term", "n", "n_docs"]

    def counted(held: dict[tuple, list[bytes]]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        keys = list(held)
        texts = [t for k in keys for t in held[k]]
        groups = np.repeat(np.arange(len(keys)), [len(held[k]) for k in keys])
        langs, sources = (pa.array([k[i] for k in keys], pa.string()) for i in range(2))
        for terms, group, rows, n_docs in term_runs(texts, groups):
            at = pa.array(group)
            columns = [langs.take(at), sources.take(at), pa.array(terms, pa.binary()), pa.array(rows), pa.array(n_docs)]
            yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches):
        held: dict[tuple, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2], strict=True):
                text = text.as_py()
                held.setdefault((lang, source), []).append(text)
                size += len(text) + 1
                if size >= CHUNK_BYTES:
                    yield from counted(held)
                    held, size = {}, 0
        yield from counted(held)

    found = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term binary, n bigint, n_docs bigint"
    )
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exact at every size."""
    share = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return 1 + F.call_function("div", share, whole)


def _source_distances(vectors: DataFrame) -> DataFrame:
    """lang, a, b, value: summed differences of the shares of a language's a-th and b-th source.

    ``vectors`` has a row for each language and term: ``base``, the shares of the sources
    without the term, and the places and shares of those with it. A task holds one number
    for each pair of sources, as the result does.
    """

    def run(batches):
        import numpy as np

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch[0].to_pylist(), object)
            for lang in set(langs):
                rows = np.flatnonzero(langs == lang)
                sources = len(batch[1][int(rows[0])])
                total = sums.setdefault(lang, np.zeros((sources, sources), np.int64))
                for at in range(0, len(rows), max(1, 1_000_000 // sources)):
                    part = batch.take(pa.array(rows[at : at + max(1, 1_000_000 // sources)]))
                    shares = part[1].flatten().to_numpy().reshape(-1, sources).copy()
                    row = np.repeat(np.arange(part.num_rows), part[2].value_lengths().to_numpy())
                    found = part[2].flatten()
                    shares[row, found.field("place").to_numpy()] = found.field("share").to_numpy()
                    for a in range(sources):
                        total[a] += np.abs(shares - shares[:, a : a + 1]).sum(axis=0)
        for lang, total in sums.items():
            for a, values in enumerate(total):
                columns = [pa.array([lang] * len(total)), pa.array([a] * len(total)), pa.array(range(len(total)))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(values)], ["lang", "a", "b", "value"])

    partial = vectors.mapInArrow(run, "lang string, a bigint, b bigint, value bigint")
    return partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame,
    min_docs: int = 30,
    top_terms: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """lang, source, part, item, value, rank: each source against the rest of its language.

    Part ``pair`` ranks the language's other sources by the summed differences of their
    shares of its kept terms; part ``term`` ranks the terms that a source uses more than
    its language does, up to ``top_terms``. A language keeps the terms found in at least
    ``min_docs`` of its documents. Equal values rank by item. Null texts, languages and
    sources count as empty ones; each row is a document of its own. A source without terms
    takes part, and a language that keeps none has pairs of value 0.
    """
    names = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in names.items()])
    counts = stored(count_terms(docs), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
    common = common.where(F.col("n_docs") >= min_docs).drop("n_docs")
    kept = stored(counts.drop("n_docs").join(common, ["lang", "term"]), "kept-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_term = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    langs = by_term.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    # as many rows as the result has sources
    groups = stored(groups.withColumn("place", place), "sources")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "place",
        smoothed_share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    top = more.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)

    absent = smoothed_share(F.lit(0).cast("bigint"), F.col("total"), F.col("terms"))
    in_order = F.sort_array(F.collect_list(F.struct("place", absent.alias("share"))))
    bases = groups.where("terms > 0").groupBy("lang").agg(F.transform(in_order, lambda x: x["share"]).alias("base"))
    found = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("found"))
    apart = _source_distances(found.join(bases, "lang").select("lang", "base", "found"))
    one = groups.select("lang", "source", F.col("place").cast("bigint").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").cast("bigint").alias("b"))
    pairs = one.join(other, "lang").where("a != b").join(apart, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")
    )
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(top)
