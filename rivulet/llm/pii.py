"""Finding personal data in texts with DataFrame functions only.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. They take the longest run of digits and miss numbers that stand side
by side or have no country code, so further spans are proposed at every group of
digits, which overlap. Boosted trees judge those by format and context, and the
best that do not overlap are kept. The trees are fitted when the
job starts, on examples made by rule, and accept a span at the lowest score at
which held-out examples are right almost always.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.boosting import BoostedTrees
from rivulet.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
# A match can only begin where its first run of characters does, or where the
# match before it ends (\G). Saying so, and never giving characters back (++),
# finds the same matches in linear time.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WRITTEN_OUT = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+"
               r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+){1,5}+")
BETWEEN = "[ \u00a0()./-]"  # what separates groups of digits
SEVEN_DIGITS = f"[0-9](?:{BETWEEN}{{0,3}}+[0-9]){{6}}"
# Empty matches where a group of digits begins; the first group holds it and up to six more behind it.
GROUPS = (rf"(?<![+(])(?:(?=[+(])|(?<![0-9]))(?=[+(]{{0,2}}+{SEVEN_DIGITS})(?![+(]{{0,2}}+[0-9]{{20}})"
          rf"(?=([+(]{{0,2}}+[0-9]++(?:{BETWEEN}{{1,3}}+[0-9]++){{0,6}}+))")
CARD = (r"^(?:[0-9]{12,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1(?:[0-9]{1,7}|[0-9]{4}\1[0-9]{1,3})"
        r"|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})$")
DATE = r"^(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"
IP_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CUES = r"(?i)(?:phone|tel|call|mobile|fax|card|visa|account|contact|mail|reach|handy|ruf|m[oó]vil|llam|appel|portable)[^0-9A-Za-z]{0,3}(?:[a-z]{1,6}[^0-9A-Za-z]{1,3}){0,2}$"
CONTEXT = 24  # characters before a span that its features see
EXAMPLES = 4000
PRECISION = 0.995
# Spans sort by their first fields.
SPAN = "array<struct<start:int,kind:int,end:int,found:string,before:string>>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Every match of the pattern with its place in code points and what stands before it."""
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda found, gap: F.struct(found.alias("found"), gap.alias("gap")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        pair["found"].alias("found"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        # What follows the last match is a gap without a match.
        return F.when(pair["found"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans")))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(pairs, none, add, lambda state: state["spans"])


def number_spans(text: Column) -> Column:
    """Cards and phone numbers that may begin at each group of digits and end with any of the next; they overlap."""
    text = F.concat(F.lit(" "), text)  # an empty match at the very start would not split the text
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(GROUPS), F.lit(1)), F.split(text, GROUPS, -1),
                       lambda found, gap: F.struct(found.alias("found"), gap.alias("gap")))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        before = F.right(F.concat(state["before"], pair["gap"]), F.lit(CONTEXT))
        place = F.struct(at.alias("at"), pair["found"].alias("found"), before.alias("before"))
        return F.when(pair["found"].isNull(), state).otherwise(F.struct(
            at.alias("at"), before.alias("before"), F.array_append(state["places"], place).alias("places")))

    none = F.struct(F.lit(-1).alias("at"), F.lit("").alias("before"),
                    F.array().cast("array<struct<at:int,found:string,before:string>>").alias("places"))

    def spans(place: Column) -> Column:
        groups = F.regexp_extract_all(place["found"], F.lit("[^0-9]*[0-9]+"), F.lit(0))

        def both(n: Column) -> Column:
            found = F.array_join(F.slice(groups, F.lit(1), n), "")
            end = place["at"] + F.length(found)
            bare = {"card": F.regexp_replace(found, "^[+(]+", ""),
                    "phone": F.when(found.contains(")"), found).otherwise(F.regexp_replace(found, r"^\(+", ""))}
            return F.array(*[F.struct((end - F.length(own)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                                      own.alias("found"), place["before"].alias("before")) for kind, own in bare.items()])

        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(groups)), both))

    def fits(span: Column) -> Column:
        return F.when(span["kind"] == KINDS.index("card"), span["found"].rlike(CARD)).otherwise(
            F.length(digits(span["found"])).between(7, 15))

    return F.filter(F.flatten(F.transform(F.aggregate(pairs, none, add, lambda state: state["places"]), spans)), fits)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits ends in its check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.length(number) - i) % 2 == 0, digit).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def valid(span: Column) -> Column:
    """The rule that a match of a fixed pattern must pass."""
    number, kind = digits(span["found"]), span["kind"]
    return (F.when(kind == KINDS.index("ip"), span["found"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
            .when(kind == KINDS.index("card"), F.when(F.length(number).between(12, 19), luhn(number)).otherwise(False))
            .when(kind == KINDS.index("phone"), F.length(number).between(9, 15)).otherwise(True))


def features(span: Column) -> list[Column]:
    """Format and context of a proposed span, as numbers."""
    found, number = span["found"], digits(span["found"])
    return [span["kind"], F.length(number), F.length(found) - F.length(number),
            F.when(F.length(number).between(12, 19), luhn(number)).otherwise(False).cast("int"),
            found.startswith("+").cast("int"), found.contains("(").cast("int"),
            span["before"].rlike(CUES).cast("int"), span["before"].rlike("[#$/=_A-Za-z]$").cast("int"),
            found.rlike(DATE).cast("int")]


def examples(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Spans made up by rule, with ``label`` 1 for personal data: numbers as people write them, and look-alikes."""
    def some(seed: int, n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))

    def number(seed: int, n: int) -> Column:
        return F.lpad(some(seed, 10 ** n).cast("string"), n, "1")

    def pick(seed: int, *values: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (some(seed, len(values)) + 1).cast("int"))

    body, check = number(1, 15), F.lit(None)
    for digit in range(10):  # the digit that makes the number valid
        check = F.coalesce(check, F.when(luhn(F.concat(body, F.lit(str(digit)))), F.lit(digit)))
    wrong = F.pmod(check + 1 + some(2, 9), F.lit(10))
    local = F.concat(number(3, 3), pick(4, "-", " ", "."), number(5, 3), pick(4, "-", " ", "."), number(6, 4))
    inner = F.concat(F.lit("("), number(3, 3), F.lit(") "), number(5, 3), F.lit("-"), number(6, 4))
    domestic = F.element_at(F.array(
        F.concat(F.lit("0"), number(13, 2), pick(14, " ", "/", "-"), number(15, 8)),
        F.regexp_replace(F.concat(F.lit("0"), number(16, 9)), "(..)(?!$)", "$1 "),
        F.regexp_replace(F.concat(F.lit("9"), number(17, 8)), "^(...)(..)(..)(..)$", "$1 $2 $3 $4"),
        F.concat(number(18, 3), F.lit("-"), number(19, 4)), number(20, 9)), (some(21, 5) + 1).cast("int"))
    year, month, day = F.concat(F.lit("20"), number(22, 2)), pick(23, "01", "7", "10", "12"), pick(24, "05", "9", "17", "28")
    date = F.when(some(25, 2) == 0, F.concat_ws("-", year, month, day)).otherwise(F.concat_ws(".", day, month, year))
    tight = F.concat(F.lit("("), number(3, 3), F.lit(")"), number(5, 3), F.lit("-"), number(6, 4))
    cue, plain = pick(7, "phone: ", "call me at ", "card ", "tel. "), pick(8, "the ", "of. ", "and, ", "", "9 ", "11-")
    other = pick(9, "part no. #", "ref=", "id_", "$", "sum ", "row ")
    either = F.when(some(10, 3) == 0, cue).otherwise(plain)
    card, phone, email = (F.lit(KINDS.index(k)) for k in ("card", "phone", "email"))
    mail = F.concat(F.lit("user"), number(3, 2), F.lit(" (at) example.org"))
    made = [(card, F.concat(body, check.cast("string")), either, 1), (card, F.concat(body, wrong.cast("string")), either, 0),
            (card, number(11, 13), other, 0), (phone, F.concat(F.lit("+1 "), inner), either, 1), (phone, inner, either, 1),
            (phone, local, cue, 1), (phone, local, other, 0), (phone, local, plain, 0), (email, mail, either, 1),
            (phone, domestic, cue, 1), (phone, domestic, plain, 0), (phone, domestic, other, 0), (phone, tight, either, 1),
            (phone, date, either, 0)]
    case = some(12, len(made))
    column = [F.coalesce(*[F.when(case == i, m[k] if k < 3 else F.lit(m[k])) for i, m in enumerate(made)]) for k in range(4)]
    return spark.range(rows).select(F.struct(column[0].alias("kind"), column[1].alias("found"),
                                             column[2].alias("before")).alias("span"), column[3].alias("label"))


def fit(spark: SparkSession) -> tuple[BoostedTrees, float]:
    """The trees and the lowest score at which nine in ten held-out examples' verdicts keep ``PRECISION``."""
    made = examples(spark)
    table = np.array(made.orderBy("id").select(*features(F.col("span")), "label").collect(), float)
    held = np.arange(len(table)) % 4 == 0
    trees = BoostedTrees(table[~held, :-1], table[~held, -1])
    score, label = trees.score(table[held, :-1]), table[held, -1]
    order = np.argsort(-score, kind="stable")
    right = np.cumsum(label[order]) / np.arange(1, len(order) + 1)
    last = np.append(np.diff(score[order]) != 0, True)  # equal scores are accepted together
    good = np.flatnonzero((right >= PRECISION) & last)
    return trees, float(score[order][good[-1]]) if len(good) else float("inf")


def with_spans(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with ``base_spans_`` and ``spans_``: what the patterns find, and that with what the trees add.

    Both are arrays ordered by start and kind; a null text has none.
    """
    trees, least = fit(documents.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    needs = {"email": text.contains("@"), "ip": text.rlike("[0-9]"), "card": text.rlike("[0-9]"), "phone": text.contains("+")}
    none = F.array().cast(SPAN)
    base = F.array_sort(F.concat(*[F.filter(F.when(needs[k], matches(text, BASE[k], k)).otherwise(none), valid)
                                   for k in KINDS]))
    proposed = F.concat(F.when(text.rlike(r"[(\[]at[)\]]"), matches(text, WRITTEN_OUT, "email")).otherwise(none),
                        F.when(text.rlike(SEVEN_DIGITS), number_spans(text)).otherwise(none))

    def apart(span: Column, others: Column) -> Column:
        return F.forall(others, lambda b: (b["end"] <= span["start"]) | (b["start"] >= span["end"]))

    def scored(span: Column) -> Column:
        """The features are an array, so that they are computed once and not in every tree."""
        own = F.transform(F.array(F.array(*[f.cast("double") for f in features(span)])),
                          lambda f: trees.score_column([f[i] for i in range(len(features(span)))]))
        # Sorted by this, the best come first, of equals the longest.
        return F.struct((-own[0]).alias("worse"), (span["start"] - span["end"]).alias("shorter"), span.alias("span"))

    found = documents.withColumn("base_spans_", base).withColumn("proposed_", proposed)
    new = F.transform(F.filter("proposed_", lambda span: apart(span, F.col("base_spans_"))), scored)
    best = F.transform(F.array_sort(F.filter(new, lambda s: s["worse"] <= -least)), lambda s: s["span"])
    kept = F.aggregate(best, none, lambda kept, span: F.when(apart(span, kept), F.array_append(kept, span)).otherwise(kept))
    return found.withColumn("spans_", F.array_sort(F.concat("base_spans_", kept))).drop("proposed_")


def as_text(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many spans of each kind the patterns find, their digest, and all ``spans``.

    Spans are written ``kind:start:end`` in code points, the end exclusive.
    """
    found = with_spans(documents.select(id_col, text_col), text_col)

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans_", lambda span: span["kind"] == KINDS.index(kind))).cast("bigint")

    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(id_col, *counts, F.sha2(as_text("base_spans_"), 256).alias("base_sha256"),
                        as_text("spans_").alias("spans"))


def redact(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; null texts stay null."""
    text, names = F.col(text_col), F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] < state["at"], state["parts"]).otherwise(F.concat(
                            state["parts"], F.array(before, F.element_at(names, span["kind"] + 1)))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans_", start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    found = with_spans(documents, text_col)
    return found.withColumn(text_col, F.when(F.size("spans_") > 0, clean).otherwise(text)).select(documents.columns)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return personal_data(read_table(spark, base, "documents"))
