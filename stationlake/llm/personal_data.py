"""Personal data in texts: fixed patterns, and contexts learned from what they find.

Four kinds of identifiers have fixed patterns. They are the seeds of a
bootstrap: the word before an identifier is a lexical pattern; patterns are
scored by the share of identifiers of one kind among all that follows them,
and what follows a good pattern is scored by it in turn, which may lift further
patterns. After a few rounds, patterns of high confidence point to identifiers
that the fixed patterns miss ("phone: 555-0199"). Secrets such as access keys
have no pattern of their own: their seeds are random strings that are assigned
to the name of a secret. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import stored

# Kinds with fixed patterns, and all kinds.
KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, "secret")
SECRET = ALL_KINDS.index("secret")
# Rounds of the bootstrap; how sure a pattern has to be, and of how many different seeds.
ROUNDS = 3
CONFIDENCE = 0.75
SEEDS = 5
# Characters before an identifier in which its pattern lies.
REACH = 40

# Possessive quantifiers and look-behinds find the same spans as the plain patterns, in linear time.
_EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_IP_PARTS = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Whatever has a digit or an at sign, with the groups of digits after it.
_CANDIDATE = r"""(?<![^\s=:"'<>])[^\s=:"'<>0-9@]*+[0-9@][^\s=:"'<>]*+(?: [0-9(+][0-9().-]*+)*+"""
# What an identifier found by its context has to look like.
_SHAPES = {
    "email": r"\A[^@]+@[^@]+\z",
    "ip": r"\A[0-9A-Fa-f]*[.:][0-9A-Fa-f.:]+\z",
    "card": r"\A(?:[^0-9]*[0-9]){12,19}\z",
    "phone": r"\A(?:[ +().-]*[0-9]){7,15}\z",
    "secret": r"\A(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/.~-]{16,}\z",
}
# Contexts that a secret is assigned in, without blanks.
_SECRET_NAME = r"""(?:token|secret|passw(?:or)?d|passphrase|credentials?|(?:api|access|private)[_-]?key)[a-z0-9_-]*["']?[=:]+["']?\z"""
# Matches whose places are added up in one go.
_STRETCH = 200
_SPAN = "struct<start:int,rank:int,end:int>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' checksum is right: every second one from the end doubled."""

    def weight(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    return F.aggregate(F.transform(digits, weight), F.lit(0), lambda total, x: total + x) % 10 == 0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value, before): code points, end exclusive, text since the last match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    kind = "array<struct<start:int,end:int,value:string,before:string>>"

    def placed(pairs: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("made"))
        return F.aggregate(pairs, start, step)

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.char_length(match["before"])
        end = begin + F.char_length(match["value"])
        one = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"), match["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["made"], F.array(one)).alias("made"))

    def moved(match: Column, by: Column) -> Column:
        return F.struct(
            (match["start"] + by).alias("start"), (match["end"] + by).alias("end"), match["value"].alias("value"), match["before"].alias("before")
        )

    def in_stretches(pairs: Column) -> Column:
        """The same for many matches: each step copies the array made so far, so that is kept short."""
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(_STRETCH))
        stretches = F.transform(firsts, lambda first: placed(F.slice(pairs, first, F.lit(_STRETCH))))
        return _let(stretches, joined)

    def joined(stretches: Column) -> Column:
        ends = F.aggregate(
            stretches, F.array(F.lit(0)), lambda ends, one: F.concat(ends, F.array(F.element_at(ends, -1) + one["at"]))
        )
        together = lambda ends: F.transform(
            stretches, lambda one, i: F.transform(one["made"], lambda match: moved(match, F.get(ends, i)))
        )
        return F.flatten(_let(ends, together))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, b: F.struct(m.alias("value"), b.alias("before")))
    return (
        F.when(F.size(found) > _STRETCH, _let(pairs, in_stretches))
        .when(F.size(found) > 0, placed(pairs)["made"])
        .otherwise(F.array().cast(kind))
    )


def fixed_spans(text: Column) -> Column:
    """The spans of the four fixed patterns, by start and then kind.

    A match that breaks its rule (a part of an address over 255, a wrong
    checksum, too few or many digits) is dropped; its text is not searched
    again.
    """
    text = F.coalesce(text, F.lit(""))
    phone_digits = lambda m: F.length(_digits(m["value"])).between(9, 15)
    rules = [
        (_EMAIL, "@", lambda m: F.lit(True)),
        (_IP, ".", lambda m: m["value"].rlike(_IP_PARTS)),
        (_CARD, "", lambda m: _luhn(m["value"])),
        (_PHONE, "+", phone_digits),
    ]
    kinds = []
    for rank, (pattern, sign, rule) in enumerate(rules):
        searched = F.when(text.contains(sign), text).otherwise("") if sign else text
        valid = F.filter(_matches(searched, pattern), rule)
        kind = F.lit(rank).alias("rank")
        # The transform runs at once, so the lambda sees this round's kind.
        kinds.append(F.transform(valid, lambda m: F.struct(m["start"].alias("start"), kind, m["end"].alias("end"))))
    return F.array_sort(F.concat(*kinds))


def _occurrences(frame: DataFrame, key: str, text: str) -> DataFrame:
    """Everything that looks like an identifier, with its kind (NULL if unseen) and the word before it."""
    marked = frame.select(
        F.col(key).alias("key"),
        F.xxhash64(text).alias("content"),
        fixed_spans(F.col(text)).alias("fixed"),
        _matches(F.coalesce(F.col(text), F.lit("")), _CANDIDATE).alias("found"),
    ).where(F.size("found") > 0)
    one = marked.select("key", "content", "fixed", F.explode("found").alias("m"))
    value = F.regexp_replace(F.col("m.value"), r"[.,;:!?)]+\z", "")
    begin, end = F.col("m.start"), F.col("m.start") + F.char_length(value)
    inside = F.filter("fixed", lambda span: (span["start"] < end) & (span["end"] > begin))
    # The word before it, with a sign of assignment and a quote: ``token="`` for ``Token = "``.
    word = F.regexp_extract(F.right(F.col("m.before"), F.lit(REACH)), r"""(\S+(?:\s*[=:]+\s*["']?)?)\s*\z""", 1)
    pattern = F.lower(F.regexp_replace(word, r"\s", ""))
    secret = pattern.rlike(_SECRET_NAME) & value.rlike(_SHAPES["secret"])
    return one.select(
        "key",
        "content",
        begin.alias("start"),
        end.alias("end"),
        value.alias("value"),
        pattern.alias("pattern"),
        F.when(secret, SECRET).otherwise(F.get(inside, F.lit(0))["rank"]).alias("rank"),
    ).where("pattern != '' and start < end")


def learned_patterns(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The patterns of high confidence and their kind, from (pattern, value, rank, n).

    ``rank`` is the kind of a seed and NULL for what is unseen. A pattern's
    confidence in a kind is the share of that kind in all that follows it,
    where unseen values count by the best pattern of the round before.
    """
    edges = edges.withColumn("score", F.when(F.col("rank").isNotNull(), 1.0).otherwise(0.0))
    scored = edges.withColumn("kind", F.col("rank"))
    for last in [False] * (rounds - 1) + [True]:
        shares = scored.groupBy("pattern").agg(
            F.sum("n").alias("total"),
            *(F.sum(F.when(F.col("kind") == r, F.col("n") * F.col("score")).otherwise(0.0)).alias(f"of{r}") for r in range(len(ALL_KINDS))),
            *(F.count(F.when(F.col("rank") == r, 1)).alias(f"seeds{r}") for r in range(len(ALL_KINDS))),
        )
        best = F.greatest(
            *(F.struct((F.col(f"of{r}") / F.col("total")).alias("sure"), F.col(f"seeds{r}").alias("seeds"), F.lit(r).alias("kind")) for r in range(len(ALL_KINDS)))
        )
        good = shares.select("pattern", best.alias("best")).where(
            (F.col("best.sure") >= CONFIDENCE) & (F.col("best.seeds") >= SEEDS)
        )
        good = good.select("pattern", F.col("best.kind").alias("kind"), F.col("best.sure").alias("sure"))
        if last:
            return good
        unseen = edges.where("rank is null").join(good, "pattern")
        values = unseen.groupBy("value").agg(F.max(F.struct("sure", "kind")).alias("top"))
        scored = edges.join(values, "value", "left").select(
            "pattern",
            "value",
            "rank",
            "n",
            F.coalesce(F.col("rank"), F.col("top.kind")).alias("kind"),
            F.when(F.col("rank").isNotNull(), 1.0).otherwise(F.coalesce(F.col("top.sure"), F.lit(0.0))).alias("score"),
        )


def find_personal_data(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``fixed`` and ``learned``: spans (start, rank, end) sorted by start and kind.

    ``rank`` is the kind's place in ALL_KINDS; positions are code points, the end
    exclusive. ``fixed`` holds the matches of the fixed patterns; ``learned``
    what contexts add: secrets, and identifiers apart from the fixed ones. NULL and empty texts have none. Rows
    stay as they are, repeated ones too; columns of these names are replaced.
    """
    found = stored(_occurrences(frame, key, text), "identifiers")
    edges = found.groupBy("pattern", "value", "rank").agg(F.count("*").alias("n"))
    good = learned_patterns(stored(edges, "contexts"))
    shape = F.lit(False)
    for rank, kind in enumerate(ALL_KINDS):
        shape = shape | ((F.col("kind") == rank) & F.col("value").rlike(_SHAPES[kind]))
    span = F.struct("start", F.col("kind").alias("rank"), "end")
    learned = found.where("rank is null").join(good, "pattern").where(shape).select("key", "content", "start", "end", "kind")
    secrets = found.where(F.col("rank") == SECRET).select("key", "content", "start", "end", F.col("rank").alias("kind"))
    learned = learned.union(secrets)
    learned = learned.groupBy("key", "content").agg(F.array_sort(F.collect_set(span)).alias("found_by_context"))
    # Written, so that its size is known when the join is planned.
    learned = stored(learned, "learned-identifiers")
    rows = frame.drop("fixed", "learned").alias("rows")
    same = F.col(f"rows.{key}").eqNullSafe(learned["key"]) & (F.xxhash64(F.col(f"rows.{text}")) == learned["content"])
    joined = rows.join(learned, same, "left")
    return joined.select(
        "rows.*",
        fixed_spans(F.col(f"rows.{text}")).alias("fixed"),
        F.coalesce(learned["found_by_context"], F.array().cast(f"array<{_SPAN}>")).alias("learned"),
    )


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda span: F.element_at(F.array(*map(F.lit, ALL_KINDS)), span["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def mask_personal_data(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The frame with every identifier in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Of overlapping identifiers the first counts and swallows the others.
    """
    found = find_personal_data(frame, key, text)
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in ALL_KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("made"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        made = F.when(
            span["start"] >= state["at"], F.concat(state["made"], before, F.element_at(names, span["rank"] + 1))
        ).otherwise(state["made"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), made.alias("made"))

    spans = F.array_sort(F.concat("fixed", "learned"))
    done = F.aggregate(spans, start, step)
    masked = F.concat(done["made"], F.substring(F.col(text), done["at"] + 1, F.char_length(text)))
    masked = F.when(F.size("fixed") + F.size("learned") > 0, masked).otherwise(F.col(text))
    return found.withColumn(text, masked).drop("fixed", "learned")
