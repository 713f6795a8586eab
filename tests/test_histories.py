"""Timelines and paths of very active players, on rows made up here."""

from __future__ import annotations

import random
import re
from decimal import Decimal

from playpulse.operators import asof, journeys

SCHEMAS = {
    "payments": "event_user long, day long, event_time long, offer_price decimal(18,2)",
    "attempts": "event_user long, day long, event_time long, name string, level int",
    "currency_stream": "event_user long, day long, event_time long, currency string, item string, quantity long",
    "cash_earned": "event_user long, day long, event_time long, amount long",
    "cash_spent": "event_user long, day long, event_time long, free_cash long",
    "raw_events": "event_id long, event_user long, day long, event_time long, event_type string, parameters string",
}


def test_timelines_of_busy_players_are_whole_and_in_order(spark, monkeypatch):
    monkeypatch.setattr(asof, "BUSY_ROWS", 100, raising=False)
    r, hour = random.Random(5), asof.HOUR_MILLIS
    rows = {name: [] for name in SCHEMAS}
    for _ in range(600):
        user, time = r.choice([1, 1, 1, 1, 2, 3, None]), r.randint(-3, 6) * hour + r.choice([0, 0, 1, 5, hour - 1])
        name = r.choice(list(SCHEMAS))
        rest = {
            "payments": (r.choice([None, Decimal("1.25"), Decimal(7)]),), "attempts": ("Level.Complete", r.choice([None, 3, 8, 12])),
            "currency_stream": ("BoostIn", "hammer", 1), "cash_earned": (r.choice([None, 5]),), "cash_spent": (2,), "raw_events": ("login", "{}"),
        }[name]
        row = (user, 0, time, *rest)
        rows[name] += [(r.randint(1, 50), *row) if name == "raw_events" else row] * r.choice([1, 1, 2])
    timelines = asof.player_timelines({name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS})
    plan = timelines._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^\n]*parameters#", plan), "payloads have a shuffle of their own to find repeats"
    got = timelines.collect()
    assert [(x.event_user, x.event_time) for x in got] == sorted((x.event_user, x.event_time) for x in got)

    wanted = []
    for name, table in rows.items():
        for row in set(table):
            user, time = (row[1], row[3]) if name == "raw_events" else (row[0], row[2])
            if user is not None:
                levels = [(x[2], x[4]) for x in rows["attempts"] if x[0] == user and x[2] <= time and x[4] is not None]
                gross = sum((x[3] or 0 for x in set(rows["payments"]) if x[0] == user and x[2] <= time), Decimal(0))
                wanted.append((user, time, name, max(levels)[1] if levels else None, gross))
    key = lambda x: (x[0], x[1], x[2])
    assert sorted(((x.event_user, x.event_time, x.source, x.level_then, x.gross_then) for x in got), key=key) == sorted(wanted, key=key)


def test_no_task_of_the_paths_reads_all_events_of_a_player(spark, tmp_path):
    rows = {"raw_events": [(i, i % 3, 0, i * 1000, "login", "{}") for i in range(30)], "payments": [(1, 0, 20_000, Decimal(1))]}
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        paths = journeys.paths_to_first_purchase(*(spark.read.parquet(f"{tmp_path}/{name}") for name in rows))
        plan = [re.sub(r"^[\s:+\-*()\d]*", "", line) for line in paths._jdf.queryExecution().executedPlan().toString().splitlines()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    by_player = [i for i, step in enumerate(plan) if re.match(r"Exchange hashpartitioning\(event_user#\d+L?, \d+", step)]
    sources = [next(step for step in plan[i + 1 :] if not step.startswith(("Project", "Filter"))) for i in by_player]
    assert sources and not [step for step in sources if "Scan" in step]
