"""Mixing overlapping sources to target weights by min-cost flow.

A document may belong to several sources. Documents are summed by their membership pattern, the
set of sources they belong to, and each pattern's words flow to the quotas of its sources. Taking
a word once is free; every further repetition costs more than the one before, so repetition is
spread as evenly as the quotas allow. Seeded documents then fill each pattern's flow.

The flow network has one node per pattern and per source. Patterns that share no source, directly
or through others, don't affect each other, so each such group is a network of its own. They are
solved on the driver, which refuses more than MAX_PATTERNS patterns; the documents themselves never
leave the executors.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.scratch import keep

MAX_PATTERNS = 500_000
#: Cost of taking a word for the first, second and third time.
REPEAT_COSTS = (0, 1, 3)
#: Documents that are weighed one by one where a pattern's selection ends, on average.
EDGE_DOCUMENTS = 1000
#: Part of a pattern's words above which a document is decided before the others.
LARGE = 0.01

WORD = r"[^\x20\x09-\x0D]+"


def weighted_targets(sizes: Mapping, weights: Mapping, most: float) -> dict:
    """Share the total size by weight, with no source above `most` times its own size.

    What a capped source leaves is shared again among the others by weight.
    """
    left, targets, open_ = float(sum(sizes.values())), {}, set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        capped = {s for s in open_ if unit * weights[s] >= most * sizes[s]}
        for s in capped or open_:
            targets[s] = float(most * sizes[s]) if capped else unit * weights[s]
            left -= targets[s]
        open_ -= capped or open_
    return targets


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], costs: Sequence[int] = REPEAT_COSTS) -> list[dict[int, int]]:
    """Min-cost flow from patterns, each (its sources, its words), to source quotas.

    Returns the words that each pattern gives to each of its sources. Quotas beyond what the
    repetitions allow stay unfilled. Successive shortest paths: each round augments the cheapest
    path from any pattern's next repetition to a source that still lacks words.
    """
    start, first, end = 0, 1 + len(patterns), 1 + len(patterns) + len(quotas)
    arcs: list[list[int]] = []  # to, capacity left, cost; arc i ^ 1 is the reverse of arc i
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def arc(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, c, w])

    for i, (sources, words) in enumerate(patterns):
        for cost in costs:
            arc(start, 1 + i, words, cost)
        for s in sources:
            arc(1 + i, first + s, len(costs) * words, 0)
    for s, quota in enumerate(quotas):
        arc(first + s, end, quota, 0)
    while True:
        best, via, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for k in out[node]:
                to, capacity, cost = arcs[k]
                if capacity > 0 and best[node] + cost < best.get(to, 1 << 62):
                    best[to], via[to] = best[node] + cost, k
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if end not in best:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= amount
            arcs[k ^ 1][1] += amount
    return [{arcs[k][0] - first: arcs[k ^ 1][1] for k in out[1 + i] if arcs[k][0] >= first and arcs[k ^ 1][1]} for i in range(len(patterns))]


def route_groups(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int]) -> list[dict[int, int]]:
    """The flow of `route`, with each group of patterns linked by common sources solved on its own."""
    leader = list(range(len(quotas)))

    def find(s: int) -> int:
        while leader[s] != s:
            leader[s] = s = leader[leader[s]]
        return s

    for sources, _ in patterns:
        for s in sources[1:]:
            leader[find(s)] = find(sources[0])
    groups: dict[int, list[int]] = {}
    for i, (sources, _) in enumerate(patterns):
        groups.setdefault(find(sources[0]) if sources else -1, []).append(i)
    flows: list[dict[int, int]] = [{} for _ in patterns]
    for members in groups.values():
        own = sorted({s for i in members for s in patterns[i][0]})
        at = {s: k for k, s in enumerate(own)}
        found = route([([at[s] for s in patterns[i][0]], patterns[i][1]) for i in members], [quotas[s] for s in own])
        for i, flow in zip(members, found):
            flows[i] = {own[k]: words for k, words in flow.items()}
    return flows


def _fill(edge: pd.DataFrame) -> pd.DataFrame:
    """Take documents in seeded order while they fit in what the pattern still needs."""
    edge = edge.sort_values(["_order", "_id"], kind="stable")
    need, take = int(edge["_need"].iloc[0]), []
    for size in edge["_size"].tolist():
        take.append(0 < size <= need)
        need -= size * take[-1]
    return edge.assign(_extra=[int(x) for x in take])[["_id", "_size", "_pattern", "_repeats", "_extra"]]


def select_documents(members: DataFrame, flows: DataFrame, seed: int) -> DataFrame:
    """How often each document is taken so that its pattern's documents sum to the pattern's flow.

    `members` has _id, _size and _pattern; `flows` has one row per pattern: _pattern, _words (the
    sum of _size), _documents and _flow. Every document is taken flow // words times. The rest is
    filled in an order drawn from `seed`. Documents that hold more than a LARGE part of their
    pattern, of which there are few, are decided first. Then whole hash ranges of the others
    follow while they fit, and single documents inside the range where the rest ends, so that the
    sum comes within a few words of it.
    """
    plan = flows.select(
        "_pattern", "_words",
        F.expr("case when _words > 0 then _flow div _words else 0 end").alias("_repeats"),
        F.expr("case when _words > 0 then _flow % _words else 0 end").alias("_rest"),
        F.greatest(F.lit(1), (F.col("_documents") / EDGE_DOCUMENTS).cast("long")).alias("_ranges"),
    )
    large = F.col("_size") > F.col("_words") * LARGE
    dealt = members.join(F.broadcast(plan), "_pattern").withColumn("_order", F.xxhash64("_id", F.lit(seed)))
    chosen = dealt.where(large).selectExpr(
        "*", "sum(_size) over (partition by _pattern order by _order, _id) as _sum", "sum(_size) over (partition by _pattern) as _all"
    ).withColumn(
        # As many as their part of the rest, or as the others can't make up for.
        "_extra", F.expr("cast(_sum <= _rest and (_sum * 1.0D * _words <= _rest * 1.0D * _all or _sum - _size < _rest - (_words - _all)) as long)")
    )
    taken = chosen.groupBy("_pattern").agg(F.sum(F.col("_size") * F.col("_extra")).alias("_taken"))
    others = (
        dealt.where(~large).join(F.broadcast(taken), "_pattern", "left")
        .withColumn("_rest", F.col("_rest") - F.coalesce("_taken", F.lit(0))).withColumn("_range", F.pmod("_order", "_ranges"))
    )
    sums = others.groupBy("_pattern", "_range", "_rest").agg(F.sum("_size").alias("_sum"))
    ranges = sums.selectExpr(
        "_pattern", "_range", "_sum",
        "_rest - coalesce(sum(_sum) over (partition by _pattern order by _range rows between unbounded preceding and 1 preceding), 0) as _need",
    )
    others = others.join(ranges, ["_pattern", "_range"])
    columns = ["_id", "_size", "_pattern", "_repeats", "_extra"]
    whole = others.where("_need >= _sum or _need <= 0").withColumn("_extra", F.expr("cast(_need >= _sum and _need > 0 as long)"))
    edge = others.where("_need < _sum and _need > 0")
    filled = edge.select("_id", "_size", "_pattern", "_repeats", "_order", "_need").groupBy("_pattern").applyInPandas(
        _fill, "_id long, _size long, _pattern array<string>, _repeats long, _extra long"
    )
    every = chosen.select(columns).unionByName(whole.select(columns)).unionByName(filled)
    return every.select("_id", "_size", "_pattern", (F.col("_repeats") + F.col("_extra")).alias("_times"))


def mix_sources(members: DataFrame, targets: Mapping[str | None, float], seed: int = 1) -> DataFrame:
    """Choose documents, with repetitions, so that each source's words reach its target.

    `members`: _id long, _size long, _pattern array<string> (the document's sources, sorted).
    `targets`: words wanted per source. Returns `members` with _times, how often each is taken.
    """
    totals = members.groupBy("_pattern").agg(F.sum("_size").alias("_words"), F.count(F.lit(1)).alias("_documents"))
    rows = totals.limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    names = sorted(targets, key=lambda s: (s is None, s or ""))
    at = {s: i for i, s in enumerate(names)}
    flows = route_groups([([at[s] for s in r[0]], int(r[1])) for r in rows], [round(targets[s]) for s in names])
    plan = [(r[0], int(r[1]), int(r[2]), sum(f.values())) for r, f in zip(rows, flows)]
    schema = "_pattern array<string>, _words long, _documents long, _flow long"
    return select_documents(members, members.sparkSession.createDataFrame(plan, schema), seed)


def mix_documents(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Mix all documents with sources weighing 1, 2, 3, 1, 2, 3, ... in order of their names.

    The mix has as many words as the documents; no source gives more than three times its words
    and no document is taken more than three times. A null source is a source of its own, the
    last; a null or blank text has no words and is never taken. Returns doc_id, size,
    source_size, target (of the document's source), taken (words,
    repetitions counted) and times (how often it is taken).
    """
    size = F.coalesce(F.regexp_count(documents["text"], F.lit(WORD)), F.lit(0)).cast("long")
    members = keep(
        documents.select(documents["doc_id"].alias("_id"), size.alias("_size"), F.array(documents["source"]).alias("_pattern")), "mix-sizes"
    )
    sizes = {r[0][0]: int(r[1]) for r in members.groupBy("_pattern").agg(F.sum("_size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = weighted_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(names)}, len(REPEAT_COSTS))
    spark = documents.sparkSession
    of_source = spark.createDataFrame([([s], sizes[s], targets[s]) for s in names], "_pattern array<string>, source_size long, target double")
    return (
        mix_sources(members, targets, seed)
        .join(F.broadcast(of_source), "_pattern")
        .select(F.col("_id").alias("doc_id"), F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("_times")).alias("taken"), F.col("_times").alias("times"))
    )
