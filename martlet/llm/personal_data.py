"""Personal data in text, found with DataFrame functions only.

Patterns propose candidate spans: e-mail and IP addresses, card and phone
numbers, and strings that look like credentials. Three labelers vote on each
candidate: the strict form of its kind (ranges, lengths, check digit), a word
list applied to the words in front of it, and the characters around it.
Expectation-maximisation over the counts of the vote patterns estimates how
reliable each labeler is without any labelled text. Its probabilities train a
logistic span classifier, which has the last word on all candidates but those
whose strict form is proof enough.

Votes are counted over all texts. Only the counts, a few for each kind, reach
the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.store import checkpointed

#: Kinds in the order that breaks ties between spans with the same start. The first four stay whenever their strict form holds.
KINDS = ("email", "ip", "card", "phone", "secret")
CERTAIN = KINDS[:4]

_LOCAL = "[A-Za-z0-9._%+-]"
#: Each begins only where a longer match could not have begun before, so that no stretch of text is scanned twice.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
}
#: What a text must contain for the pattern to be tried.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
#: Words that announce a kind, looked for in the last characters in front of a candidate.
GAZETTEER = {
    "email": "e-?mail|mail|contact|address|write|reach",
    "ip": "ip|host|server|address|client|from",
    "card": "card|visa|mastercard|amex|credit|debit|payment|account",
    "phone": "phone|tel|telephone|mobile|cell|call|fax",
    "secret": "token|secret|password|passwd|pwd|key|apikey|api_key|credential|bearer",
}
_BEFORE = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _strict(kind: str, value: Column) -> Column:
    """Whether a match has the strict form of its kind."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return ~value.rlike(r"(^|\.)0*(25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3,})(\.|$)")
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike("[A-Za-z]{12,}|^[A-Za-z]+[0-9]{1,4}$")


def _vote(yes: Column, no: Column | None = None) -> Column:
    return F.when(yes, 1).otherwise(F.when(no, -1).otherwise(0) if no is not None else -1)


def _of_kind(kind: str, text: Column) -> Column:
    """The candidates of one kind in ``text``, as structs in their order."""
    pattern = F.lit(PATTERNS[kind])
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"), F.split(text, PATTERNS[kind], -1).alias("gaps"))
    empty = F.from_json(F.lit("[]"), "array<struct<start:int,rank:int,end:int,strict:boolean,form:int,words:int,around:int>>")
    rank = KINDS.index(kind)

    def spans(both: Column) -> Column:
        matches, gaps = both["matches"], both["gaps"]

        def step(done: Column, i: Column) -> Column:
            value, gap = F.get(matches, i), F.get(gaps, i)
            start = done["at"] + F.length(gap)
            end = start + F.length(value)
            strict = _strict(kind, value)
            near = F.right(gap, F.lit(_BEFORE))
            after = F.left(F.get(gaps, i + 1), F.lit(1))
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), strict.alias("strict"), _vote(strict).alias("form"),
                _vote(near.rlike(rf"(?i)(?:^|[^a-z])(?:{GAZETTEER[kind]})[^a-z0-9]*$"), F.lit(False)).alias("words"),
                _vote(near.rlike(r"[=:\"'(<]\s*$") | after.rlike("^[\"')>]"), near.rlike("[A-Za-z0-9]$") | after.rlike("^[A-Za-z0-9]")).alias("around"),
            )
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]

    sign = text.contains(_SIGNS[kind]) if kind in _SIGNS else text.rlike("[0-9]")
    # One pair of arrays for each text, read by name inside the function above.
    result = F.flatten(F.transform(F.array(found), lambda both: F.when(F.size(both["matches"]) > 0, spans(both)).otherwise(empty)))
    return F.when(sign, result).otherwise(empty)


def candidates(text: Column) -> Column:
    """All candidate spans of a text by start and kind, with their votes. A null or empty text has none.

    Positions count characters from 0; the end is exclusive. Card candidates
    that fail to be one stay candidates, as do the others.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_of_kind(kind, whole) for kind in KINDS]))


_VOTES = ("form", "words", "around")


def estimate(counts: dict[tuple[int, tuple[int, ...]], int], rounds: int = 50) -> dict[tuple[int, tuple[int, ...]], float]:
    """Probability that a candidate with a kind and votes is personal data.

    counts: candidates by kind and votes (-1, 0 or 1 for each labeler).
    Expectation-maximisation where the labelers err independently, each at its
    own rates, and every kind has its own share of true spans. It starts from
    the majority of the votes, the strict form counting twice.
    """
    chance = {key: 1 / (1 + math.exp(-1.5 * (key[1][0] + sum(key[1])))) for key in counts}
    for _ in range(rounds):
        share: dict = defaultdict(lambda: [1.0, 1.0])
        rates: dict = defaultdict(lambda: 0.5)
        totals = [1.5, 1.5]
        for key, n in counts.items():
            for truth, weight in ((1, n * chance[key]), (0, n * (1 - chance[key]))):
                share[key[0]][truth] += weight
                totals[truth] += weight
                for labeler, vote in enumerate(key[1]):
                    rates[labeler, vote, truth] += weight
        for key in counts:
            odds = math.log(share[key[0]][1] / share[key[0]][0])
            for labeler, vote in enumerate(key[1]):
                odds += math.log(rates[labeler, vote, 1] / totals[1]) - math.log(rates[labeler, vote, 0] / totals[0])
            chance[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def train(counts: dict[tuple[int, tuple[int, ...]], int], chance: dict[tuple[int, tuple[int, ...]], float], steps: int = 400, rate: float = 0.5) -> dict[tuple[str, int, int], float]:
    """Weights of a logistic classifier over the kind and each vote, fitted to the estimated probabilities."""
    features = lambda key: [("kind", key[0], 0), *((name, vote, 0) for name, vote in zip(_VOTES, key[1]))]
    weights: dict[tuple[str, int, int], float] = defaultdict(float)
    total = sum(counts.values())
    for _ in range(steps):
        slope: dict = defaultdict(float)
        for key, n in counts.items():
            value = sum(weights[f] for f in features(key))
            error = chance[key] - 1 / (1 + math.exp(-value))
            for f in features(key):
                slope[f] += error * n / total
        for f, change in slope.items():
            weights[f] += rate * 4 * change
    return dict(weights)


def accepted(spans: Column, weights: dict[tuple[str, int, int], float]) -> Column:
    """The spans that the classifier accepts or whose strict form is proof enough."""

    def value(span: Column) -> Column:
        terms = [F.when(span["rank" if name == "kind" else name] == at, w).otherwise(0.0) for (name, at, _), w in sorted(weights.items())]
        return reduce(lambda a, b: a + b, terms, F.lit(0.0))

    return F.filter(spans, lambda s: ((s["rank"] < len(CERTAIN)) & s["strict"]) | (value(s) > 0))


def fit(spans: DataFrame, column: str = "candidates") -> dict[tuple[str, int, int], float]:
    """Weights of the span classifier, from the votes on all candidates in ``column``."""
    found = spans.select(F.explode(column).alias("s")).groupBy("s.rank", *[f"s.{v}" for v in _VOTES]).count().collect()
    counts = {(r["rank"], tuple(r[v] for v in _VOTES)): r["count"] for r in found}
    return train(counts, estimate(counts))


def find(docs: DataFrame, keep: Sequence[str | Column], text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns and ``spans``, the accepted spans (start, rank of the kind, end, strict) by start and kind.

    A null or empty text has no spans. Repeated rows each get their own equal result; of an
    empty table nothing is returned."""
    found = checkpointed(docs.select(*keep, candidates(F.col(text)).alias("_candidates_")))
    return found.select(*found.columns[:-1], accepted(F.col("_candidates_"), fit(found, "_candidates_")).alias("spans"))


def count_of(kind: str, spans: Column) -> Column:
    """How many of ``spans`` have this kind."""
    rank = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with a tag such as <EMAIL> for each span. Of spans that overlap, the first is masked and stretched over the others."""
    tags = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    empty = F.from_json(F.lit("[]"), "array<string>")

    def step(done: Column, s: Column) -> Column:
        inside = s["start"] < done["at"]
        piece = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(tags, s["rank"]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(inside, done["pieces"]).otherwise(F.concat(done["pieces"], piece)).alias("pieces"))

    finish = lambda done: F.concat(F.concat_ws("", done["pieces"]), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0).alias("at"), empty.alias("pieces")), step, finish)).otherwise(text)


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the same rows and columns, its texts masked."""
    # Candidates are searched for twice, as a stored copy of all texts would take as much disk as the input.
    found = candidates(F.col(text))
    weights = fit(docs.select(found.alias("candidates")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), found.alias("found"))
    rows = rows.select("row", accepted(F.col("found"), weights).alias("spans"))
    return rows.select(*[masked(F.col(f"row.`{c}`"), F.col("spans")).alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def without_overlaps(spans: Column) -> Column:
    """``spans``, sorted by start, without those that begin inside an earlier one."""
    none = F.slice(spans, 1, 0)
    step = lambda done, s: F.when(s["start"] < F.coalesce(F.element_at(F.when(F.size(done) > 0, done), -1)["end"], F.lit(0)), done).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(spans, none, step)
