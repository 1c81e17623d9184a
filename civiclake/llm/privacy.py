"""Personal data, and the words that give it away.

Addresses, numbers and cards are found by their form. Beyond these, a name or
nickname that keeps occurring in the texts with one address reveals it as well:
how much is estimated from the corpus. The pointwise mutual information of a
word and an entity, over the entity's own information, is the share of the
entity that the word discloses; words above one threshold are removed, words
above a lower one generalised, wherever they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.tables import kept, kept_for_join, may_contain, membership_filter
from civiclake.llm.text import ALPHANUMERIC, Texts, blocks, row_of

# Kinds found by form, then words that disclose an entity; also the order of spans with one start.
FORMS = ["email", "ip", "card", "phone"]
KINDS = [*FORMS, "remove", "generalise"]

REMOVE_SHARE = 0.9
GENERALISE_SHARE = 0.75
# Different texts that must hold both a word and an entity before the estimate counts.
LEAST_TEXTS = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits that failed from its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

_HINTS = np.zeros(256, bool)
_HINTS[list(b"0123456789@")] = True


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address, with the part before each @ taken from the right so long words cost no more than short ones."""
    begin, at = 0, text.find("@")
    while at >= 0:
        part = text[begin:at]
        start = begin + len(part.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        begin = found.end() if found else at + 1
        at = text.find("@", begin)


def find_forms(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all personal data known by its form, in code points, by start and kind."""
    found = [(start, end, "email") for start, end in _emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((*match.span(), "ip"))
    for kind, pattern, low, high in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", match[0])
            if low <= len(digits) <= high and (kind == "phone" or _luhn(digits)):
                found.append((*match.span(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _entities(text: str, spans: list[tuple[int, int, str]]) -> list[str]:
    """What the spans of a text name, each once, however it is written."""
    values = ((kind, text[start:end]) for start, end, kind in spans)
    return sorted({f"{k}:{v.translate(_CAPITALS) if k in ('email', 'ip') else _NOT_DIGIT.sub('', v)}" for k, v in values})


def _scan(docs: DataFrame) -> DataFrame:
    """Forms of every document and the entities they name; texts without a digit or @ are not even decoded."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            column = batch.column("text")
            texts = Texts(column)
            spans, entities = [[]] * len(batch), [[]] * len(batch)
            for i in np.flatnonzero(texts.count(_HINTS[texts.data])):
                text = column[int(i)].as_py()
                if found := find_forms(text):
                    spans[i] = [dict(zip(("start", "end", "kind"), s, strict=True)) for s in found]
                    entities[i] = _entities(text, found)
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(spans, pa.list_(span)), pa.array(entities, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "spans", "entities"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, spans array<struct<start int, end int, kind string>>, entities array<string>"
    return docs.mapInArrow(run, schema)


def _words(column: pa.Array, wanted: np.ndarray | None = None, free: bool = True) -> tuple[np.ndarray, ...]:
    """Hash, row, start and end in code points of the words that may be ``wanted``; if ``free``, only those outside all forms."""
    texts = Texts(column)
    lowered = texts.lower()
    starts, ends = lowered.words(ALPHANUMERIC)
    hashes = lowered.hashes(starts, ends)
    if wanted is not None:
        asked = may_contain(wanted, hashes)
        starts, ends, hashes = starts[asked], ends[asked], hashes[asked]
    row = row_of(starts, texts.bounds)
    if not free or not len(row):
        return hashes, row, starts, ends
    letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    first = letters[texts.bounds]
    starts, ends = letters[starts], letters[ends]
    taken = np.zeros(letters[-1] + 1, np.int64)
    for i in np.intersect1d(row, np.flatnonzero(texts.count(_HINTS[texts.data]))):
        for start, end, _ in find_forms(column[int(i)].as_py()):
            taken[first[i] + start + 1 : first[i] + end + 1] = 1
    taken = np.cumsum(taken)
    outside = taken[starts] == taken[ends]
    return hashes[outside], row[outside], (starts - first[row])[outside], (ends - first[row])[outside]


def _distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of value and row once, by value."""
    order = np.lexsort((rows, values))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], rows[new]


def _unseen(batch: pa.RecordBatch, copied: np.ndarray, seen: set[int]) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows without copies of texts that this task has had, and which of them may have copies elsewhere."""
    hashes = batch.column("text_hash").to_numpy()
    repeated = may_contain(copied, hashes.view(np.uint64))
    fresh = np.ones(len(hashes), bool)
    for i in np.flatnonzero(repeated):
        fresh[i] = hashes[i] not in seen
        seen.add(hashes[i])
    return batch.filter(pa.array(fresh)), repeated[fresh]


def _text_counts(docs: DataFrame, copied: Broadcast, wanted: Broadcast | None = None, within: Broadcast | None = None) -> DataFrame:
    """``word, texts``: in how many different texts each word occurs.

    Filters narrow this to the ``wanted`` words, and to texts ``within`` a set. Texts that
    may have copies are counted by their hash, all others inside the task.
    """

    def merge(parts: list[pa.Table]) -> pa.Table:
        joined = pa.concat_tables(parts).group_by(["word", "of"]).aggregate([("n", "sum")])
        return joined.select(["word", "of", "n_sum"]).rename_columns(["word", "of", "n"]).combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts: list[pa.Table] = []
        for batch in batches:
            if within is not None:
                batch = batch.filter(pa.array(may_contain(within.value, batch.column("text_hash").to_numpy().view(np.uint64))))
            for block in blocks([batch], "text"):
                block, repeated = _unseen(block, copied.value, seen)
                hashes, row, _, _ = _words(block.column("text"), wanted.value if wanted else None, free=False)
                words, row = _distinct(hashes.view(np.int64), row)
                shared = repeated[row]
                found, counts = np.unique(words[~shared], return_counts=True)
                one_by_one = np.arange(len(found) + shared.sum()) >= len(found)
                of = np.concatenate([np.zeros(len(found), np.int64), block.column("text_hash").to_numpy()[row[shared]]])
                word, n = np.concatenate([found, words[shared]]), np.concatenate([counts, np.ones(shared.sum(), np.int64)])
                parts.append(pa.table({"word": word, "of": pa.array(of, mask=~one_by_one), "n": n.astype(np.int64)}))
                if sum(map(len, parts)) > 1 << 19:
                    parts = [merge(parts)]
                    if len(parts[0]) > 1 << 18:
                        yield from parts.pop().to_batches()
        if parts:
            yield from merge(parts).to_batches()

    rows = docs.select("text_hash", "text").mapInArrow(run, "word long, of long, n long").groupBy("word", "of").agg(F.sum("n").alias("n"))
    return rows.groupBy("word").agg(F.sum(F.when(F.col("of").isNull(), F.col("n")).otherwise(1)).alias("texts"))


def _held_words(docs: DataFrame, copied: Broadcast, wanted: Broadcast, within: Broadcast) -> DataFrame:
    """``text_hash, word``: the wanted words of the texts within a set, other than those inside a form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(within.value, batch.column("text_hash").to_numpy().view(np.uint64))))
            for block in blocks([batch], "text"):
                block, _ = _unseen(block, copied.value, seen)
                hashes, row, _, _ = _words(block.column("text"), wanted.value)
                words, row = _distinct(hashes.view(np.int64), row)
                yield pa.RecordBatch.from_arrays([pa.array(block.column("text_hash").to_numpy()[row]), pa.array(words)], names=["text_hash", "word"])

    return docs.select("text_hash", "text").mapInArrow(run, "text_hash long, word long").distinct()


def disclosing_words(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """``word, kind``: words that disclose an entity beyond the thresholds.

    With N texts, a word in w of them, an entity in e and both in b, the word
    discloses log(N b / (w e)) of the entity's log(N / e). All four count
    different texts, so copies neither prove nor hide anything. As b is at most
    e, only words with w <= e (N / e) ** (1 - threshold) can qualify; the
    others are left out before words and entities are paired.
    """
    share_of = docs.sparkSession.sparkContext.broadcast
    texts = scanned.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))
    total = texts.count()
    held = scanned.filter(F.size("entities") > 0).select("text_hash", F.explode("entities").alias("entity")).distinct()
    entities = kept_for_join(held.groupBy("entity").agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") >= LEAST_TEXTS))
    most = entities.agg(F.max("holders")).first()[0]
    if most is None:
        return docs.sparkSession.createDataFrame([], "word long, kind string")
    held = kept_for_join(held.join(entities, "entity"))
    copied = share_of(membership_filter(texts.filter("copies > 1"), F.col("text_hash")))
    within = share_of(membership_filter(held, F.col("text_hash")))
    bound = lambda e: e * F.pow(F.lit(float(total)) / e, F.lit(1 - GENERALISE_SHARE)) * (1 + 1e-9)
    possible = F.col("texts").between(LEAST_TEXTS, bound(F.lit(float(most))))
    likely = _text_counts(docs, copied, within=within).filter(possible)
    wanted = share_of(membership_filter(likely, F.col("word")))
    counts = kept_for_join(_text_counts(docs, copied, wanted).filter(possible))
    wanted = share_of(membership_filter(counts, F.col("word")))
    pairs = (
        _held_words(docs, copied, wanted, within).join(counts, "word").join(held, "text_hash").filter(F.col("texts") <= bound(F.col("holders")))
        .groupBy("entity", "word", "holders", "texts").agg(F.count(F.lit(1)).alias("both")).filter(F.col("both") >= LEAST_TEXTS)
    )
    own = F.log(F.lit(float(total)) / F.col("holders"))
    share = F.log(F.lit(float(total)) * F.col("both") / (F.col("texts") * F.col("holders"))) / F.nullif(own, F.lit(0.0))
    kind = F.when(share >= REMOVE_SHARE, "remove").when(share >= GENERALISE_SHARE, "generalise")
    return pairs.select("word", kind.alias("kind")).filter("kind IS NOT NULL").groupBy("word").agg(F.max("kind").alias("kind"))


def _occurrences(docs: DataFrame, risky: DataFrame) -> DataFrame:
    """``word_id, word_hash, words``: every place where a disclosing word stands, per document."""
    wanted = docs.sparkSession.sparkContext.broadcast(membership_filter(risky, F.col("word")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes, row, start, end = _words(block.column("text"), wanted.value)
            columns = [block.column("doc_id").take(pa.array(row)), block.column("text_hash").take(pa.array(row))]
            columns += [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["word_id", "word_hash", "start", "end", "word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = docs.mapInArrow(run, f"word_id {kind}, word_hash long, start int, end int, word long").join(risky, "word")
    return places.groupBy("word_id", "word_hash").agg(F.collect_set(F.struct("start", "end", "kind")).alias("words"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, forms, spans`` per document: what has a known form, and all that should go.

    Spans are ``start, end, kind`` in code points, by start and then in the
    order of ``KINDS``. Rows equal in id and text are alike; a NULL or empty
    text has no spans.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    scanned = kept(_scan(docs))
    risky = kept_for_join(disclosing_words(docs, scanned))
    if risky.isEmpty():
        return scanned.select("doc_id", "text_hash", F.col("spans").alias("forms"), "spans")
    words = kept_for_join(_occurrences(docs, risky))
    joined = scanned.join(words, F.expr("text_hash = word_hash AND doc_id <=> word_id"), "left")
    kinds = F.array(*map(F.lit, KINDS))
    ranked = F.transform(
        F.concat("spans", F.coalesce("words", F.array().cast("array<struct<start int, end int, kind string>>"))),
        lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"]),
    )
    order = F.transform(F.sort_array(ranked), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return joined.select("doc_id", "text_hash", F.col("spans").alias("forms"), order.alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced: forms by their kind in brackets, words by a dash or removed."""
    found = find_personal_data(docs).filter(F.size("spans") > 0).select(F.col("doc_id").alias("found_id"), "text_hash", "spans").distinct()
    named = {kind: f"[{kind}]" for kind in FORMS} | {"remove": "", "generalise": "[word]"}
    labels = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])
    keyed = docs.select(F.struct("*").alias("row"))
    joined = keyed.join(found, F.expr("xxhash64(row.text) = text_hash AND row.doc_id <=> found_id"), "left")
    text = F.col("row.text")
    step = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.when(s["start"] < a["at"], F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(
            F.struct(
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), labels[s["kind"]]).alias("out"),
                s["end"].alias("at"),
            )
        ),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    clean = F.when(F.col("spans").isNull(), text).otherwise(step)
    return joined.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"bigint(size(filter(forms, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(listed("forms"), 256).alias("base_sha256"), listed("spans").alias("spans"))
