"""Personal data in texts: plain patterns find seeds, and their contexts find the rest.

Emails, IP addresses, card and phone numbers are matched by form. Each match is an instance
that the words around it support. Spark then scores the graph of contexts and instances in
turns: a context is as good as the share of known data among what it surrounds, a number or
address that no pattern knows is as likely as its good contexts make it. What passes
``ACCEPTED`` is reported as well. Numbers written in groups are tried as a whole too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.session import materialize
from eventlane.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 2
# Different instances that a context must surround, and the scores that count.
SUPPORT, GOOD, ACCEPTED = 5, 0.6, 0.9
CONTEXT = 48  # characters searched for the words beside an instance

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number starts where no digit stands before it; the look-behind keeps long runs linear.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9@]\S*+")
# Groups of digits with a space, dot, hyphen or bracket between; seven digits end a number.
_JOINT = r"(?:[ .-]?\(|\)[ .-]?|[ .-])"
_GROUPED = re.compile(rf"[0-9](?<![0-9][0-9])[0-9]{{0,5}}+(?:{_JOINT}[0-9]{{1,6}}+(?!\w))*+"
                      rf"(?:{_JOINT}[0-9]{{7,}}+(?!\w))?+")
_DIGITS = re.compile(r"[0-9]++")
MOST_DIGITS = 19  # of one number: the longest cards
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others (ISO/IEC 7812)."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[d] for d in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the data that has a known form, leftmost first for each kind."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        # the part before @ reaches back as far as its characters do, but not into the last match
        before = text[free : m.start()]
        start = free + len(before.rstrip(_LOCAL))
        free = m.start() + 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
              if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def grouped_numbers(text: str) -> list[tuple[int, int]]:
    """(start, end) of the numbers that are written in groups with spaces or brackets."""
    found = []
    for m in _GROUPED.finditer(text):
        if len(m[0]) < 4:
            continue
        runs, size = [], MOST_DIGITS
        for group in _DIGITS.finditer(text, m.start(), m.end()):
            size += len(group[0])
            if size > MOST_DIGITS:  # too long for one number: the next begins
                runs.append([group.start(), 0])
                size = len(group[0])
            runs[-1][1] = group.end()
        for start, end in runs:
            if text[max(0, start - 1) : start] == "(" and ")" in text[start:end]:
                start -= 1
            if end - start >= 4 and (text[start] == "(" or " " in text[start:end]):
                found.append((start, end))
    return found


def _key(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


def _contexts(text: str, start: int, end: int) -> list[int]:
    """The lexical patterns around a span: the word or two before it, the word after it."""
    before = [w.strip(".,;:()\"'") for w in text[max(0, start - CONTEXT) : start].lower().split()[-2:]]
    after = [w.strip(".,;:()\"'") for w in text[end : end + CONTEXT].lower().split()[:1]]
    patterns = [("1", *before[-1:]), ("2", *before), ("3", *before[-1:], *after)]
    return [_key(*p) for n, p in enumerate(patterns, 2) if len(p) >= min(n, 3)]


def render(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


FOUND = "array<struct<start:int,end:int,kind:int,instance:long,contexts:array<long>>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()),
                      ("instance", pa.int64()), ("contexts", pa.list_(pa.int64()))])
    for batch in batches:
        counts, texts, found = [], [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            spans = plain_spans(text)
            own = [(s, e, kind) for s, kind, e in spans]
            taken = sorted((s, e) for s, e, _ in own)
            at, covered = 0, 0
            for m in _NUMBER.finditer(text):
                # numbers and addresses without a known form, with the letters they begin with
                while at < len(taken) and taken[at][0] < m.end():
                    covered = max(covered, taken[at][1])
                    at += 1
                if m.start() >= covered:
                    head = text[max(covered, m.start() - CONTEXT) : m.start()]
                    end = m.start() + len(m[0].rstrip(".,;:!?)\"'"))
                    if end - m.start() >= 4:
                        own.append((m.start() - len(head) + len(head.rstrip(_LOCAL)), end, -1))
            starts, ends = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]
            own += [(s, e, -1) for s, e in grouped_numbers(text) if ends[bisect_left(starts, e)] <= s]
            found.append([(s, e, kind, _key(text[s:e].lower()), _contexts(text, s, e))
                          for s, e, kind in own])
            counts.append([sum(k == kind for _, k, _ in spans) for kind in range(4)])
            texts.append(render(spans))
        columns = list(zip(*counts)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns), pa.array(texts, pa.string()),
             pa.array([sha256(t.encode()).hexdigest() for t in texts], pa.string()),
             pa.array([[dict(zip(("start", "end", "kind", "instance", "contexts"), x)) for x in f]
                       for f in found], pa.list_(item))],
            ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base", "base_sha256", "found"])


def _scored_instances(links: DataFrame) -> DataFrame:
    """Likelihood of each instance and kind from its contexts, over ``links`` (context,
    instance, kind; kind -1: unknown)."""
    sizes = links.select("context", "instance").distinct().groupBy("context").agg(
        F.count("*").alias("size")).where(F.col("size") >= SUPPORT)
    known = links.where("kind >= 0").select("context", "instance", "kind", F.lit(1.0).alias("score"))
    unknown = links.where("kind < 0").select("context", "instance")
    scored = known
    for i in range(ROUNDS):
        good = scored.groupBy("context", "kind").agg(F.sum("score").alias("score")).join(
            sizes, "context").select("context", "kind", (F.col("score") / (F.col("size") + 1)).alias("score"))
        good = good.where(F.col("score") >= GOOD)
        likely = unknown.join(good, "context").groupBy("instance", "kind").agg(
            (1 - F.exp(F.sum(F.log(1.0001 - F.col("score"))))).alias("score"))
        likely = materialize(likely, "likely")
        if i < ROUNDS - 1:
            scored = known.unionByName(unknown.join(likely, "instance"))
    return likely


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in the whole texts of ``documents`` (doc_id, text).

    Returns a row for each row: doc_id, n_email, n_ip, n_card, n_phone (data of known form),
    base_sha256 (of their spans) and spans (``kind:start:end`` of all that was found, by start;
    code points, end exclusive). Null texts count as empty.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    scanned = materialize(rows.mapInArrow(
        _scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, "
               f"base_sha256 string, found {FOUND}"), "personal-data")
    seen = scanned.select("doc_id", "base_sha256", F.explode("found").alias("x")).select(
        "doc_id", "base_sha256", "x.*")
    links = materialize(seen.select(F.explode("contexts").alias("context"), "instance", "kind").distinct(),
                        "contexts")
    best = _scored_instances(links).where(F.col("score") >= ACCEPTED).groupBy("instance").agg(
        F.max(F.struct("score", "kind"))["kind"].alias("as"))
    # rows of one doc_id are told apart by what was found in them, and where
    place = F.xxhash64("doc_id", "base_sha256", F.transform("found", lambda x: F.struct(x["start"], x["instance"])))
    more = scanned.select(place.alias("place"), F.explode("found").alias("x")).where("x.kind < 0").select(
        "place", "x.start", "x.end", "x.instance").join(best, "instance").groupBy("place").agg(
        F.array_sort(F.collect_set(F.struct("start", (-F.col("end")).alias("back"), F.col("as").alias("kind"))))
        .alias("more"))
    # a part of a grouped number follows it closely; the whole is reported
    inside = lambda x, i: reduce(lambda a, b: a | b, [
        F.coalesce(F.get("more", i - n)["back"] <= x["back"], F.lit(False)) for n in range(1, 7)])
    more = more.select("place", F.transform(F.filter("more", lambda x, i: ~inside(x, i)), lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), (-x["back"]).alias("end"))).alias("more"))
    names = F.array(*[F.lit(k) for k in KINDS])
    base = F.transform(F.filter("found", lambda x: x["kind"] >= 0), lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    spans = F.array_join(F.transform(F.array_sort(F.concat(base, "more")), lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    return scanned.withColumn("place", place).join(more, "place", "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        F.when(F.col("more").isNull(), F.col("base")).otherwise(spans).alias("spans"))


def personal_data_in_documents(spark, tables: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return personal_data(read_table(spark, tables, "documents", ["doc_id", "text"]))
