"""Reply times across day boundaries against a brute-force walk over each chat."""

import datetime as dt
import statistics

from marthouse.plans.activity.chats import first_response_times
from marthouse.sources.schemas import CHAT_MESSAGES


def _brute_force(rows):
    waits = {}
    for chat in {r[1] for r in rows}:
        talk = sorted((r for r in rows if r[1] == chat and r[5] in ("client", "operator")),
                      key=lambda r: (r[2], r[0]))
        for i, msg in enumerate(talk):
            if msg[5] != "client" or (i and talk[i - 1][5] == "client"):
                continue
            reply = next((m[2] for m in talk[i + 1:] if m[5] == "operator"), None)
            if reply is not None:
                key = (chat, msg[2].date().replace(day=1))
                waits.setdefault(key, []).append((reply - msg[2]).total_seconds())
    return {k: (len(v), statistics.median(v), max(v)) for k, v in waits.items()}


def test_waits_spanning_days_and_months(spark):
    # made-up chats: replies the next day and next month, runs of client messages
    # across midnight, a bot message type that is ignored, a repeated delivery
    t = dt.datetime
    rows = [
        (1, 10, t(2025, 1, 31, 23, 50), t(2025, 1, 31, 23, 50), "a", "client", None, "x"),
        (2, 10, t(2025, 2, 1, 0, 10), t(2025, 2, 1, 0, 10), "a", "client", None, "x"),
        (3, 10, t(2025, 2, 3, 9, 0), t(2025, 2, 3, 9, 0), "b", "operator", None, "x"),
        (4, 10, t(2025, 2, 3, 9, 5), t(2025, 2, 3, 9, 5), "a", "client", None, "x"),
        (5, 10, t(2025, 2, 3, 9, 6), t(2025, 2, 3, 9, 6), "c", "bot", None, "x"),
        (6, 10, t(2025, 2, 3, 9, 7), t(2025, 2, 3, 9, 7), "b", "operator", None, "x"),
        (6, 10, t(2025, 2, 3, 9, 7), t(2025, 2, 3, 9, 7), "b", "operator", None, "x"),
        (7, 10, t(2025, 2, 4, 8, 0), t(2025, 2, 4, 8, 0), "a", "client", None, "x"),
        (8, 20, t(2025, 3, 1, 12, 0), t(2025, 3, 1, 12, 0), "d", "operator", None, "x"),
        (9, 20, t(2025, 3, 1, 12, 0), t(2025, 3, 1, 12, 0), "e", "client", None, "x"),
        (10, 20, t(2025, 3, 2, 12, 0), t(2025, 3, 2, 12, 0), "d", "operator", None, "x"),
    ]
    df = spark.createDataFrame(rows, CHAT_MESSAGES)
    got = {(r["chat_id"], r["month"]): (r["waits"], r["median_seconds"], r["max_seconds"])
           for r in first_response_times(df).collect()}
    assert got == _brute_force(rows)
