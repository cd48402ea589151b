"""URL filter: host and path rules, and a character model for the addresses they leave open.

Two smoothed Markov models of variable order, one of accepted and one of rejected addresses,
give each character a probability after up to two characters before it, backing off to
shorter contexts as far as the longer ones are rare. Their log-likelihood difference per
character, against a calibrated threshold, decides. The alphabet is folded to a fixed size,
so a model is a table of fixed size however many addresses it has seen.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols of the model: the edge of an address, letters, any digit, marks, anything else.
SYMBOLS = "^" + LOWER + "0/.-?=&_#:%~"
SIZE = len(SYMBOLS)


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, for paths that start with `path`."""

    name: str  # host and path, like "example.org/en/"
    verdict: str  # "allow" or "block"

    def fits(self) -> Column:
        host, _, path = self.name.partition("/")
        own = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        return own & F.startswith("path", F.lit(f"/{path}"))


def url_parts(url: Column) -> dict[str, Column]:
    """Host (A-Z in lower case) and path; both empty for null or for text without "://"."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return {"host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)}


def ruled(addresses: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Adds `rule` and `ruled` (its verdict) by the longest rule that fits; null if none does."""
    found = F.coalesce(*(F.when(rule.fits(), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("ruled")))
                         for rule in sorted(rules, key=lambda r: (-len(r.name), r.name))))
    return addresses.withColumn("found", found).select(*addresses.columns, "found.rule", "found.ruled")


def folded(url: Column) -> Column:
    """The address in the model's symbols, with two edges before and one after it."""
    plain = F.translate(F.coalesce(url, F.lit("")), UPPER + "123456789", LOWER + "000000000")
    return F.concat(F.lit("^^"), F.regexp_replace(plain, r"[^a-z0/.\-?=&_#:%]", "~"), F.lit("^"))


def _grams(text: Column) -> Column:
    """Number of each run of three symbols, from 0 to SIZE ** 3 - 1."""
    def numbers(codes: Column) -> Column:
        run = F.sequence(F.lit(0), F.size(codes) - 3)
        return F.transform(run, lambda i: (codes[i] * SIZE + codes[i + 1]) * SIZE + codes[i + 2])

    codes = F.transform(F.split(text, ""), lambda symbol: F.instr(F.lit(SYMBOLS), symbol) - 1)
    # Binding the codes as a lambda's variable computes them once for an address.
    return F.transform(F.array(codes), numbers)[0]


def log_ratios(examples: DataFrame) -> Column:
    """Constant array of log(p accepted / p rejected) by number of the symbol run.

    `examples` has url and accepted (boolean). Counts are summed over all examples; each
    order's probability is mixed with the next shorter one's by the number of different
    symbols seen after its context.
    """
    counts = (examples.select("accepted", F.explode(_grams(folded(F.col("url")))).alias("gram"))
              .groupBy("gram").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")))
    spark = examples.sparkSession
    grid = spark.range(SIZE ** 3).withColumnRenamed("id", "gram").join(counts, "gram", "left")
    first, second, third = (F.floor(F.col("gram") / SIZE ** 2), F.floor(F.col("gram") / SIZE) % SIZE, F.col("gram") % SIZE)
    grid = grid.select("gram", first.alias("a"), second.alias("b"), third.alias("c"), F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.coalesce("yes", F.lit(0)).alias("n")),
        F.struct(F.lit(-1).alias("sign"), F.coalesce("no", F.lit(0)).alias("n")))).alias("of")).select("*", "of.*")

    def total(value: Column, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy("sign", *keys))

    n = F.col("n")
    # Each pair of symbols stands in SIZE rows of the grid, each single symbol in SIZE ** 2.
    grid = grid.select("*", total(n, "b", "c").alias("n_bc"), total(n, "c").alias("n_c"),
                       total(n, "a", "b").alias("n_ab"), total(F.signum(n), "a", "b").alias("kinds_ab"))
    grid = grid.select("*", total(F.col("n_bc"), "a", "b").alias("n_b"),
                       total(F.signum("n_bc"), "a", "b").alias("kinds_b"),
                       total(F.col("n_c"), "a", "b").alias("n_all"))
    shortest = (F.col("n_c") + 1) / (F.col("n_all") + SIZE)
    shorter = F.when(F.col("n_b") > 0, (F.col("n_bc") + F.col("kinds_b") * shortest) / (F.col("n_b") + F.col("kinds_b"))).otherwise(shortest)
    longest = F.when(F.col("n_ab") > 0, (n + F.col("kinds_ab") * shorter) / (F.col("n_ab") + F.col("kinds_ab"))).otherwise(shorter)
    ratio = grid.groupBy("gram").agg(F.sum(F.col("sign") * F.log(longest)).alias("ratio"))
    values = [row["ratio"] for row in ratio.orderBy("gram").collect()]  # SIZE ** 3 numbers, always
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def mean_ratio(url: Column, ratios: Column) -> Column:
    """Log-likelihood difference of an address per symbol; positive: like accepted ones."""
    total = F.aggregate(_grams(folded(url)), F.lit(0.0), lambda sum_, gram: sum_ + F.get(ratios, gram))
    return total / (F.length(folded(url)) - 2)


def judge_urls(addresses: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Adds host, path, rule, verdict and score to `addresses`, which has a column url.

    The rule that fits decides; its addresses also train the character models, and the middle
    between the mean scores of both kinds is the threshold for all others. Where either kind
    is missing there is nothing to tell apart, and addresses without a rule are allowed.
    Columns of these names that `addresses` has already are replaced.
    """
    addresses = addresses.drop("host", "path", "rule", "ruled", "found", "verdict", "score")
    judged = ruled(addresses.withColumns(url_parts(F.col("url"))), rules)
    examples = judged.filter(F.col("ruled").isNotNull()).select("url", (F.col("ruled") == "allow").alias("accepted"))
    score = mean_ratio(F.col("url"), log_ratios(examples))
    means = dict(examples.groupBy("accepted").agg(F.avg(score)).collect())
    likely = F.lit("allow")
    if len(means) == 2:
        likely = F.when(F.col("score") < sum(means.values()) / 2, "block").otherwise("allow")
    return judged.withColumn("score", score).withColumn("verdict", F.coalesce("ruled", likely)).drop("ruled")
