"""Allow or block web pages by their address.

Hand-written rules decide the addresses they fit.  They also label examples for two
character models, one of allowed and one of blocked addresses, which decide the rest: an
address is allowed if its log-likelihood ratio per character reaches a threshold that is
calibrated on labelled addresses the models have not seen.

The models are variable-order Markov chains: each character is predicted from up to
``ORDER - 1`` characters before it, and every longer context is smoothed towards the next
shorter one.  They are one table with a row per character run, which holds by how much the
run changes the log ratio compared with the run that is one character shorter.  The ratio
of an address is then a plain sum over its runs, those the models have never seen included.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import lower_ascii, own_name
from vaultline.sources.tables import materialize, read_table

ORDER = 4
PRIOR = 2.0
ALPHABET = 128
# Labelled addresses that train and calibrate the models, of either kind.
MAX_LABELLED = 50_000
CALIBRATION_SHARE = 5

# (action, host/path): the host covers its subdomains, the path everything below it.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address; both empty for a null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is the address's or a parent of it and whose path begins its path."""
    def fits(rule: str) -> Column:
        name, slash, below = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + below)

    longest = sorted({rule for _, rule in rules}, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest], F.lit(None).cast("string"))


def _runs(addresses: DataFrame) -> DataFrame:
    """A row for each run of 1 to ``ORDER`` characters of ``address``."""
    ends = addresses.select("*", F.explode(F.sequence(F.lit(1), F.length("address"))).alias("end"))
    return ends.select("*", F.explode(F.sequence(F.lit(1), F.least("end", F.lit(ORDER)))).alias("length")).select(
        *addresses.columns, "end", "length", F.substr("address", F.col("end") - F.col("length") + 1, F.col("length")).alias("run"))


class CharacterRatio(NamedTuple):
    """What character runs add to the log ratio of an address.

    ``runs`` has a row (run, gain, after) per run of the labelled addresses.  A character that
    never followed its context still changes the ratio, by what the context holds in ``after``;
    ``start`` is that change for the empty context.  A run that was seen adds ``gain`` to it.
    """

    runs: DataFrame
    start: float


def _unseen(good: Column, bad: Column) -> Column:
    """The change by a character that never followed a context seen ``good`` and ``bad`` times."""
    return F.log((F.coalesce(bad, F.lit(0)) + PRIOR) / (F.coalesce(good, F.lit(0)) + PRIOR))


def train_ratio(labelled: DataFrame) -> CharacterRatio:
    """The two models, from addresses that are marked ``allowed`` or not."""
    counts = materialize(_runs(labelled).groupBy("length", "run").agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")))
    contexts = materialize(counts.groupBy(F.expr("substring(run, 1, length - 1)").alias("context")).agg(
        F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")))
    even = F.lit(1.0 / ALPHABET)
    shorter = None
    levels = []
    for length in range(1, ORDER + 1):
        level = counts.where(F.col("length") == length).select(
            "run", "good", "bad", F.substring("run", 1, length - 1).alias("context"), F.substring("run", 2, length).alias("tail")).join(
            contexts, "context")
        if shorter is None:
            level = level.select("*", even.alias("less_good"), even.alias("less_bad"))
        else:
            level = level.join(shorter.select(
                F.col("run").alias("tail"), F.col("p_good").alias("less_good"), F.col("p_bad").alias("less_bad")), "tail")
        shorter = materialize(level.select(
            "run", "less_good", "less_bad", _unseen(F.col("all_good"), F.col("all_bad")).alias("unseen"),
            ((F.col("good") + PRIOR * F.col("less_good")) / (F.col("all_good") + PRIOR)).alias("p_good"),
            ((F.col("bad") + PRIOR * F.col("less_bad")) / (F.col("all_bad") + PRIOR)).alias("p_bad")))
        levels.append(shorter.select("run", (
            F.log(F.col("p_good") / F.col("p_bad")) - F.log(F.col("less_good") / F.col("less_bad")) - F.col("unseen")).alias("gain")))
    runs = reduce(DataFrame.unionByName, levels).join(contexts.withColumnRenamed("context", "run"), "run", "left").select(
        "run", "gain", _unseen(F.col("all_good"), F.col("all_bad")).alias("after"))
    start = contexts.where(F.col("context") == "").select(_unseen(F.col("all_good"), F.col("all_bad"))).first()
    return CharacterRatio(materialize(runs), start[0] if start else 0.0)


def score_addresses(addresses: DataFrame, ratio: CharacterRatio) -> DataFrame:
    """``addresses`` (distinct, not empty) with the log ratio per character."""
    followed = F.col("end") < F.length("address")
    return _runs(addresses).join(ratio.runs, "run", "left").groupBy(*addresses.columns).agg((
        F.sum(F.coalesce("gain", F.lit(0.0)) + F.when(followed, F.coalesce("after", F.lit(0.0))).otherwise(0.0)) / F.length("address")
        + ratio.start).alias("ratio"))


def best_threshold(scored: DataFrame) -> float:
    """The ratio that best parts allowed from blocked addresses, each kind weighing the same.

    Ratios are counted in steps of a hundredth, so few numbers reach the driver.
    """
    steps = sorted(scored.groupBy(F.floor(F.col("ratio") * 100).alias("step")).agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")).collect())
    good, bad = sum(s.good for s in steps) or 1, sum(s.bad for s in steps) or 1
    gain, best, threshold = 0.0, 0.0, -100.0
    for s, after in zip(steps, steps[1:]):  # all up to this step blocked: blocked ones caught, allowed ones lost
        gain += s.bad / bad - s.good / good
        if gain > best + 1e-9:
            best, threshold = gain, (s.step + 1 + after.step) / 200
    return threshold


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    A page without a rule gets the models' verdict.  If the rules label addresses of one
    kind only there is nothing to compare, and such pages are allowed, as are those whose
    address is null, empty or has no ``://``.  Of rules that are equal the first counts.
    """
    actions = dict(reversed([(rule, action) for action, rule in rules]))
    host, path = host_and_path(F.col(url))
    address, judged, ratio_of = (own_name(pages, c) for c in ("_address", "_judged", "_ratio"))
    parsed = pages.select(
        *[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
        host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        address, F.concat("host", "path"))
    decision = F.coalesce(*[F.when(F.col("rule") == r, F.lit(a)) for r, a in actions.items()], F.lit(None).cast("string"))

    known = materialize(parsed.select(F.col(address).alias("address"), (decision == "allow").alias("allowed")).where(
        F.length("address") > 0).distinct())
    order = F.xxhash64("address")
    labelled = materialize(reduce(DataFrame.unionByName, [
        known.where(F.col("allowed") == kind).orderBy(order, "address").limit(max_labelled) for kind in (True, False)]))
    apart = F.pmod(F.xxhash64(F.lit(3), "address"), F.lit(CALIBRATION_SHARE)) == 0
    ratio = train_ratio(labelled.where(~apart))
    threshold = best_threshold(score_addresses(labelled.where(apart), ratio))
    open_ones = materialize(score_addresses(known.where(F.col("allowed").isNull()).select("address"), ratio)).select(
        F.col("address").alias(judged), F.col("ratio").alias(ratio_of))

    by_model = F.when(F.col(ratio_of) < threshold, F.lit("block")).otherwise(F.lit("allow"))
    return parsed.join(open_ones, F.col(address) == F.col(judged), "left").select(
        *[F.col(f"`{c}`") for c in parsed.columns if c != address], F.coalesce(decision, by_model).alias("verdict"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), RULES)
