"""Click paths against a search through all subsequences of short sessions."""

import random
from collections import Counter
from itertools import combinations

from pipewright.plans.paths import click_paths
from pipewright.schemas import TABLE_SCHEMAS


def test_paths_equal_all_subsequences(spark):
    rng = random.Random(6)
    columns = TABLE_SCHEMAS["click_events"].names
    rows, sessions = [], {}
    for s in range(60):
        for _ in range(rng.randint(0, 6)):
            kind, minute = rng.choice(["product", "product", "cart", "cancel", "home"]), rng.randint(0, 7)
            product = rng.choice(["1", "2", "03", ""])
            row = {"session_id": f"s{s}", "user_id": "", "created_at": f"2024-01-01 00:0{minute}:00 UTC", "event_type": kind, "uri": f"/product/{product}"}
            rows += [tuple(row.get(c, "x") for c in columns)] * rng.randint(1, 2)
            step = product if kind == "product" else kind
            if step and kind != "home":
                sessions.setdefault(s, set()).add((minute, step))
    rows.append(tuple({"created_at": "soon", "event_type": "cart"}.get(c, "other") for c in columns))
    counts = Counter()
    for steps in sessions.values():
        found = {tuple(x for _, x in c) for n in range(2, len(steps) + 1) for c in combinations(sorted(steps), n) if len({t for t, _ in c}) == n}
        counts.update(found)
    want = {" > ".join(p): (n, n / len(sessions)) for p, n in counts.items() if n >= 0.05 * len(sessions)}
    got = {r.path: (r.sessions, r.share) for r in click_paths(spark.createDataFrame(rows, TABLE_SCHEMAS["click_events"]), 0.05).collect()}
    assert want and got == want
