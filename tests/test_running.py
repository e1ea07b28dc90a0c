"""Running totals and settlement where one key holds most rows, against plain loops over invented rows."""

import random

from pyspark.sql import functions as F

from marthouse.operators.running import carry_forward, running_total
from marthouse.plans.activity.settlement import settle


def test_running_totals_and_carried_values_of_a_large_key(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.8 else rng.randrange(2, 9), k, rng.randrange(1, 99),
             rng.choice([None, None, k])) for k in range(4_000)]
    table = (spark.createDataFrame(rows, "client long, at long, amount long, mark long")
             .selectExpr("client", "at", "CAST(amount AS decimal(16,2)) AS amount", "mark").repartition(5))
    want_total, want_mark, total, mark = {}, {}, {}, {}
    for client, at, amount, own in rows:
        want_total[at], total[client] = total.get(client, 0), total.get(client, 0) + amount
        want_mark[at] = mark[client] = own if own is not None else mark.get(client)
    got = running_total(table, ["client"], ["at"], "amount", "before").collect()
    assert {r["at"]: int(r["before"]) for r in got} == want_total and len(got) == len(rows)
    got = carry_forward(table, ["client"], "at", ["mark"]).collect()
    assert {r["at"]: r["mark"] for r in got} == want_mark and len(got) == len(rows)


def test_one_large_client_is_settled_oldest_first(spark):
    rng = random.Random(4)
    flows = [(1 if rng.random() < 0.9 else 2, rng.random() < 0.5, f"2025-01-{rng.randrange(1, 29):02d}",
              "invoice", k, rng.randrange(1, 50)) for k in range(3_000)]
    want = []
    for client in (1, 2):
        debits, credits = ([[at, k, amount] for c, is_debit, at, _, k, amount in sorted(flows, key=lambda r: (r[2], r[4]))
                            if c == client and is_debit == side] for side in (True, False))
        while debits and credits:
            shared = min(debits[0][2], credits[0][2])
            want.append((client, debits[0][1], credits[0][1], shared, int(credits[0][0][-2:]) - int(debits[0][0][-2:])))
            for side in (debits, credits):
                side[0][2] -= shared
                if not side[0][2]:
                    side.pop(0)
    table = (spark.createDataFrame(flows, "client_id long, is_debit boolean, at string, kind string, id long, amount long")
             .withColumns({"at": F.col("at").cast("timestamp_ntz"), "amount": F.col("amount").cast("decimal(16,2)")}))
    got = settle(table.repartition(4)).select("client_id", "debit_id", "payment_id", "settled", "days").collect()
    assert sorted((*r[:3], int(r[3]), r[4]) for r in got) == sorted(want)
    assert settle(table.limit(0)).count() == 0
