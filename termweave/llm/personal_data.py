"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust scores.

All work is done by DataFrame functions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.text_batches import free_name

# Each pattern starts only where a longer run of the same characters cannot begin earlier,
# and never gives characters back, so a scan stays linear on long runs of one kind.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"

IP_IN_RANGE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

# Words that make a span of the kind more likely when they stand near it.
CONTEXT_WORDS = {
    "email": r"e-?mail|mail|contact|write",
    "ip": r"ip|address|host|server|login",
    "card": r"card|visa|mastercard|credit|payment",
    "phone": r"phone|tel|call|fax|mobile|cell",
    "iban": r"iban|bank|account|transfer",
    "ssn": r"ssn|social\s+security",
    "local_phone": r"phone|tel|call|fax|mobile|cell",
}
# Score of a confirmed span before its context is read.
BASE_SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4, "local_phone": 0.4}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40
MIN_SCORE = 0.6
KINDS = tuple(BASE_SCORES)

#: Spans that are collected in one array before groups are joined, and characters in a stretch of text.
GROUP = 128
STRETCH = 1024

SPAN = "struct<start:int,end:int,value:string>"
SCORED = "struct<kind:string,start:int,end:int,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Sum of the digits, every second one from the right doubled (9 taken off above 9), divisible by ten."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(
        digits, lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d).cast("int")
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    """The country code and check digits moved to the end, letters read as 10 to 35: remainder 1 by 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    codes = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    remainder = F.aggregate(
        codes, F.lit(0), lambda r, c: ((r * F.when(c > 9, F.lit(100)).otherwise(F.lit(10)) + c) % 97).cast("int")
    )
    return remainder == 1


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed span keeps the rules of its kind."""
    n_digits = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP_IN_RANGE),
        "card": n_digits.between(13, 19) & _passes_luhn(value),
        "phone": n_digits.between(9, 15),
        "iban": _passes_mod_97(value),
        "ssn": F.lit(True),
        "local_phone": F.lit(True),
    }[kind]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often, and in whatever lambda, it is used."""
    return F.transform(F.array(value), use)[0]


def _located(text: Column, found: Column, pattern: str) -> Column:
    """Matches with their offsets in code points: the pieces between the matches give the distances.

    Adding to an array copies it, so spans are collected in groups of bounded size.
    """
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def add(state: Column, pair: Column) -> Column:
        start = (state["at"] + F.length(pair["gap"])).cast("int")
        end = (start + F.length(pair["value"])).cast("int")
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_group(state: Column, group: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return _with(
            F.aggregate(group, begin, add),
            lambda done: F.struct(done["at"].alias("at"), F.concat(state["groups"], F.array(done["spans"])).alias("groups")),
        )

    def groups(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(GROUP))
        return F.transform(firsts, lambda first: F.slice(pairs, first, F.lit(GROUP)))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("groups"))
    pairs = F.arrays_zip(found.alias("value"), between.alias("gap"))
    located = F.flatten(F.aggregate(_with(pairs, groups), empty, add_group, lambda state: state["groups"]))
    return F.when(F.size(found) > 0, located).otherwise(F.array().cast(f"array<{SPAN}>"))


def _nearby(stretches: Column, span: Column) -> Column:
    """The span with the characters around it, from the text cut into stretches: a search from the start would read it all."""
    first, last = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["end"] + CONTEXT_CHARS
    skipped = F.floor(first / STRETCH).cast("int")
    around = F.array_join(F.slice(stretches, skipped + 1, F.floor(last / STRETCH).cast("int") - skipped + 1), "")
    return F.substring(around, first - skipped * STRETCH + 1, last - first)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of (kind, start, end, score), to every row.

    Spans are ordered by kind (as in ``KINDS``) and start; offsets count code points and the end is
    exclusive.  Matches of a kind never overlap: the leftmost is taken, and one that fails its check
    is dropped whole.  E-mail addresses, IP addresses, payment cards and international phone numbers
    always stay once confirmed.  Bank accounts need a right checksum; social security numbers and local
    phone numbers need a context word nearby; none of these may overlap a span of the first four kinds.
    A null or empty text gives an empty array.  An existing column ``personal_data`` is replaced.
    """
    patterns = {
        "email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE,
        "iban": IBAN, "ssn": SOCIAL_SECURITY, "local_phone": LOCAL_PHONE,
    }
    whole, base, more = (free_name(name, documents.columns) for name in ("whole_text", "base_spans", "more_spans"))
    found = {kind: free_name(f"found_{kind}", documents.columns) for kind in patterns}
    located = {kind: free_name(f"located_{kind}", documents.columns) for kind in patterns}
    # a plain substring test is much cheaper than a scan by pattern
    needed = {"email": F.instr(whole, "@") > 0, "phone": F.instr(whole, "+") > 0}
    none = F.array().cast("array<string>")
    rows = documents.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
    rows = rows.withColumns({
        found[kind]: F.when(
            needed.get(kind, F.lit(True)), F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
        ).otherwise(none)
        for kind, pattern in patterns.items()
    })
    rows = rows.withColumns({
        located[kind]: _located(F.col(whole), F.col(found[kind]), pattern) for kind, pattern in patterns.items()
    })

    def scored(kind: str) -> Column:
        def score(span: Column, stretches: Column) -> Column:
            bonus = F.when(_nearby(stretches, span).rlike(rf"(?i)\b(?:{CONTEXT_WORDS[kind]})\b"), F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
            return F.struct(
                F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                F.round(F.lit(BASE_SCORES[kind]) + bonus, 2).alias("score"),
            )

        confirmed = F.filter(F.col(located[kind]), lambda s: _confirmed(kind, s["value"]))
        cut = F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{STRETCH}}}+"), F.lit(0))
        scores = _with(cut, lambda stretches: F.transform(confirmed, lambda span: score(span, stretches)))
        return F.when(F.size(located[kind]) > 0, scores).otherwise(F.array().cast(f"array<{SCORED}>"))

    rows = rows.withColumn(base, F.concat(*(scored(kind) for kind in KINDS[:4])))
    rows = rows.withColumn(more, F.concat(*(scored(kind) for kind in KINDS[4:])))
    apart = F.filter(
        F.col(more),
        lambda m: (m["score"] >= MIN_SCORE)
        & ~F.exists(F.col(base), lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    rows = rows.withColumn("personal_data", F.concat(base, apart))
    return rows.drop(whole, base, more, *found.values(), *located.values())


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the four pattern-defined kinds and the list of all spans per document."""
    found = find_personal_data(documents.select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*KINDS[:4]))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select(
        "doc_id", *counts[:4], F.sha2(span_list(base), 256).alias("base_sha256"), span_list(spans).alias("spans"), *counts[4:]
    )
