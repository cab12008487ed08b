"""Find personal data: by fixed formats, and by contexts learned from what the formats find.

Email addresses, network addresses, payment cards and phone numbers have formats of their own.
Other identifiers (passwords, access tokens, account numbers) don't, but they often follow a label
such as ``password=`` or ``token = "``.  The labels are learned by bootstrapping:

1. Entities of known format are the seeds.
2. Every label that stands before an identifier is a pattern; labels and identifiers form a graph.
3. In turns, a pattern is scored by how sure its identifiers are, and an identifier by its best
   pattern.
4. Whatever stands behind a pattern with a high score is an identifier too, seen before or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.text_bytes import slices
from fieldops.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds only save retries inside a run of digits that has failed from its start.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Seeds among the identifiers: long hexadecimal keys and the key ids of a public cloud.
_KEY = re.compile(r"(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{16,}|AKIA[0-9A-Z]{16}")
_DIGIT = re.compile(r"[0-9]")
_IDENTIFIER = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_+/-"
_IDENTIFIER_REST = re.compile(r"[A-Za-z0-9_+/-]*")
#: A label: a word and how it leads to what follows it, as in ``key=``, ``"key": "`` or ``key is``.
_LABEL = re.compile(r"([^\W\d_]{2,30})[\"'`]?(?:\x20?([:=#]|=>|:=)\x20?|\x20(is|was)\x20)[\"'`]?$")
SHORTEST_IDENTIFIER = 6


def _run_start(text: str, end: int, least: int, characters: str) -> int:
    """Start of the run of ``characters`` that ends at ``end``, not before ``least``."""
    while end > least:
        part = text[max(least, end - 64) : end]
        kept = len(part.rstrip(characters))
        end -= len(part) - kept
        if kept:
            break
    return end


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """Entities of fixed format as ``(number of the kind, start, end)``, by kind, then start.

    Each kind takes its leftmost matches, one after another; those that fail the kind's check are
    dropped.
    """
    found = []
    if "@" in text:
        done = 0
        at = text.find("@")
        while at >= 0:
            start = _run_start(text, at, done, _LOCAL_PART)
            match = _DOMAIN.match(text, at) if start < at else None
            if match:
                done = match.end()
                found.append((0, start, done))
            at = text.find("@", max(at + 1, done))
    if not _DIGIT.search(text):
        return found
    found += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m.groups())]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, match.start(), match.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m.group())) <= 15]
    return found


def _label(text: str, start: int) -> str | None:
    match = _LABEL.search(text, max(0, start - 40), start)
    return match[1].lower() + (match[2] or " " + match[3]) if match else None


def find_identifiers(text: str, known: list[tuple[int, int, int]]) -> list[tuple[str | None, str, int, int, bool, bool]]:
    """``(label, identifier, start, end, seed, of a known format)`` of all identifiers in a text.

    An identifier is a run of letters, digits and ``_ + / -`` with a digit in it, or an entity of
    known format.  Only seeds are returned without a label.
    """
    found = [(_label(text, s), text[s:e], s, e, True, True) for _, s, e in known]
    spans = sorted((s, e) for _, s, e in known)
    place, digit = 0, _DIGIT.search(text)
    while digit:
        at = digit.start()
        start, end = _run_start(text, at, 0, _IDENTIFIER), _IDENTIFIER_REST.match(text, at).end()
        while place < len(spans) and spans[place][1] <= start:
            place += 1
        if end - start >= SHORTEST_IDENTIFIER and (place == len(spans) or spans[place][0] >= end):
            label, seed = _label(text, start), bool(_KEY.fullmatch(text, start, end))
            if label or seed:
                found.append((label, text[start:end], start, end, seed, False))
        digit = _DIGIT.search(text, end)
    return [f for f in found if f[0] or not f[5]]


def score_labels(links: DataFrame, turns: int = 3, least: float = 0.5, support: int = 3) -> DataFrame:
    """Labels that introduce personal data: ``label, score``.

    ``links`` has one row for each label and identifier that stand together (``label, identifier,
    seed``).  A label's score is the mean certainty of its different identifiers, counting two
    uncertain ones more; a seed is certain, and any other identifier is as certain as its best
    label.  Labels with fewer than ``support`` identifiers, or a score under ``least``, are left out.
    """
    known = links.withColumn("certainty", F.col("seed").cast("double"))
    for turn in range(turns):
        scores = known.groupBy("label").agg(
            (F.sum("certainty") / (F.count(F.lit(1)) + 2)).alias("score"), F.count(F.lit(1)).alias("n")
        )
        if turn < turns - 1:
            best = (
                known.join(scores, "label").groupBy("identifier").agg(F.max("score").alias("best"))
            )
            known = known.join(best, "identifier").select(
                "label", "identifier", "seed", F.greatest(F.col("seed").cast("double"), "best").alias("certainty")
            ).checkpoint()
    return scores.where((F.col("n") >= support) & (F.col("score") >= least)).select("label", "score")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All personal data of every document, by kind and place.

    Returns ``doc_id, text_md5`` and ``spans``, an array of ``kind, start, end`` in the order of
    ``KINDS``, then by start.  Places count characters, and ``end`` is exclusive.  Kind ``secret``
    holds what the learned labels and the seeds add; it never overlaps the other kinds.  A null
    text counts as empty.  Every input row gives one row.
    """
    checkpoint_root(documents.sparkSession)
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    candidate = pa.struct([
        ("label", pa.string()), ("identifier", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
        ("seed", pa.bool_()), ("known", pa.bool_()),
    ])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = pc.fill_null(part.column("text"), "").to_pylist()
            known = [find_formats(t) for t in texts]
            others = [find_identifiers(t, k) for t, k in zip(texts, known)]
            as_dicts = lambda rows, kind: [[dict(zip(kind.names, r)) for r in row] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("text_md5"), pa.array(as_dicts(known, span), pa.list_(span)),
                    pa.array(as_dicts(others, candidate), pa.list_(candidate)),
                ],
                names=["doc_id", "text_md5", "known", "candidates"],
            )

    found = (
        documents.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("text_md5"))
        .mapInArrow(find, "doc_id long, text_md5 string, known array<struct<kind:int,start:int,end:int>>, "
                    "candidates array<struct<label:string,identifier:string,start:int,end:int,seed:boolean,known:boolean>>")
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    )
    candidates = found.select("_row", F.explode("candidates").alias("c")).select("_row", "c.*")
    links = (
        candidates.where("label IS NOT NULL").groupBy("label", F.md5("identifier").alias("identifier"))
        .agg(F.max("seed").alias("seed")).checkpoint()
    )
    learned = candidates.where("NOT known").join(score_labels(links), "label", "left").where("seed OR score IS NOT NULL")
    added = learned.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct(F.lit(len(KINDS) - 1).alias("kind"), "start", "end"))).alias("added")
    )
    spans = F.concat("known", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")))
    named = F.transform(spans, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
    ))
    return found.join(added, "_row", "left").select("doc_id", "text_md5", named.alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same rows with each piece of personal data replaced by its kind in angle brackets.

    A column ``n_chars`` is set to the new length; other columns stay.  Texts without personal data
    and null texts stay as they are.
    """
    found = (
        find_personal_data(documents).where(F.size("spans") > 0)
        .groupBy("text_md5").agg(F.first("spans").alias("_spans"))
    )
    # As one column, the row can't clash with the names used here.
    keyed = documents.select(F.struct("*").alias("_row"), F.md5("text").alias("_md5"))
    joined = keyed.join(found, keyed["_md5"] == found["text_md5"], "left").select("_row", "_spans")
    schema = documents.schema

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            pa.RecordBatch.from_arrays([*b.column("_row").flatten(), b.column("_spans")], names=[*schema.names, "_spans"]) for b in batches
        )
        for part in slices(rows):
            texts = part.column("text").to_pylist()
            for row, spans in enumerate(part.columns[-1].to_pylist()):
                if spans:
                    texts[row] = _masked(texts[row], spans)
            columns = dict(zip(schema.names, part.columns))
            columns["text"] = pa.array(texts, part.column("text").type)
            if "n_chars" in columns:
                columns["n_chars"] = pc.utf8_length(columns["text"]).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return joined.mapInArrow(mask, schema)


def _masked(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
