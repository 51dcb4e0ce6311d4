"""Mix a corpus from its sources by target weights over a tree.

Texts hang on a tree of levels, such as domain, language and source.  A token budget
flows down from the root by the weights of the branches.  A branch without enough
text passes its shortage to its siblings first; only what all siblings together
can't take moves up to those of the parent.  Every leaf then reads its texts in
seeded random order, epoch after epoch, until its budget is used up.

The tree is as large as the configuration and its budgets are worked out on the
driver.  Texts are chosen without gathering a leaf in one task: the order is cut
into ranges, whole ranges are taken by their summed tokens, and only the range
where the budget ends is looked at text by text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

RANGES = 1024
LANGUAGE_WEIGHTS = {("en",): 0.5, ("de",): 0.2, ("fr",): 0.15, ("es",): 0.15}
SEED = 11


def share_budget(supply: Mapping[tuple, int], budget: float, weights: Mapping[tuple, float],
                 epochs: int = 4) -> dict[tuple, float]:
    """Tokens for each leaf of `supply` (path to tokens available).

    weights has a weight for any path in the tree; others weigh 1, and 0 shuts a branch
    out.  No leaf gets more than `epochs` times its tokens."""
    if not supply:
        return {}
    # Text below a branch of weight 0 is never read, so no level above may count on it.
    usable = {path: tokens if all(weights.get(path[:i + 1], 1.0) > 0 for i in range(len(path))) else 0
              for path, tokens in supply.items()}
    return _share(usable, budget, weights, epochs)


def _share(supply: Mapping[tuple, int], budget: float, weights: Mapping[tuple, float], epochs: int) -> dict[tuple, float]:
    if list(supply) == [()]:
        return {(): min(budget, epochs * supply[()])}
    branches: dict = {}
    for path, tokens in supply.items():
        branches.setdefault(path[0], {})[path[1:]] = tokens
    room = {b: epochs * sum(leaves.values()) for b, leaves in branches.items()}
    weigh = {b: weights.get((b,), 1.0) for b in branches}
    given = dict.fromkeys(branches, 0.0)
    open_, left = {b for b in branches if weigh[b] > 0}, budget
    while open_:
        total = sum(weigh[b] for b in open_)
        full = {b for b in open_ if left * weigh[b] / total >= room[b]}
        if not full:
            given.update({b: left * weigh[b] / total for b in open_})
            break
        for b in full:
            given[b] = room[b]
        left = budget - sum(given[b] for b in branches if b not in open_ or b in full)
        open_ -= full
    return {(b, *path): tokens for b, leaves in branches.items() for path, tokens in _share(
        leaves, given[b], {p[1:]: w for p, w in weights.items() if len(p) > 1 and p[0] == b}, epochs).items()}


def _order(seed: int, epoch: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(epoch) if isinstance(epoch, str) else epoch, "doc_id", "text")


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], tokens: int | None = None,
        share: float = 0.5, epochs: int = 4, seed: int = SEED) -> DataFrame:
    """The texts of docs (doc_id, text and levels) to train on, with n_tokens
    (words) and epoch; a text read in two epochs comes twice.

    The budget is `tokens`, or `share` of all tokens there are.  NULL levels are a
    branch of their own.  A text is taken if the budget of its leaf isn't used up
    before it begins.  Texts without words, or NULL, are left out.
    """
    columns = [c for c in docs.columns if c not in ("n_tokens", "epoch")]
    count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = docs.select(*columns, count.cast("long").alias("n_tokens"),
                        F.to_json(F.struct(*levels), {"ignoreNullFields": "false"}).alias("_leaf")).where("n_tokens > 0")
    leaves = sized.groupBy("_leaf", *levels).agg(F.sum("n_tokens").alias("supply")).collect()  # one row per leaf
    supply = {tuple(r[name] for name in levels): r.supply for r in leaves}
    budget = share_budget(supply, share * sum(supply.values()) if tokens is None else tokens, weights, epochs)
    plan = []
    for r in leaves:
        given = round(budget[tuple(r[name] for name in levels)])
        plan.append((r["_leaf"], given // r.supply, given % r.supply))
    plan = docs.sparkSession.createDataFrame(plan, "_leaf string, _whole int, _rest long")

    # The last epoch of each leaf is read up to _rest tokens.
    last = sized.join(F.broadcast(plan), "_leaf").withColumn("_at", _order(seed, "_whole"))  # one row per leaf
    last = last.withColumn("_range", F.pmod("_at", F.lit(RANGES)))
    ranges = last.groupBy("_leaf", "_range", "_rest").agg(F.sum("n_tokens").alias("_sum"))
    before = Window.partitionBy("_leaf").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranges.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .where("_before < _rest").select("_leaf", "_range", "_before", (F.col("_before") + F.col("_sum") > F.col("_rest")).alias("_cut")))
    begun = last.join(ranges, ["_leaf", "_range"])
    inside = Window.partitionBy("_leaf", "_range").orderBy("_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = (begun.where("_cut").withColumn("_before", F.col("_before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
           .where("_before < _rest"))
    part = begun.where("not _cut").unionByName(cut).withColumn("epoch", F.col("_whole"))
    whole = last.where("_whole > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_whole") - 1)))
    return whole.select(*columns, "n_tokens", "epoch").unionByName(part.select(*columns, "n_tokens", "epoch"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the corpus by tokens, mixed by language and, within it, evenly by source."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, ["lang", "source"], LANGUAGE_WEIGHTS).select("doc_id", "lang", "source", "n_tokens", "epoch")
