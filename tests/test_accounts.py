"""Duplicate accounts against a comparison of all pairs; the people are made up."""

from __future__ import annotations

import datetime
import random

from revspan.operators.accounts import duplicate_accounts
from revspan.sources.schemas import USERS


def close(a: str, b: str) -> bool:
    """Equal, or one character inserted, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    shorter = {b[:i] + b[i + 1 :] for i in range(len(b))}
    return a == b or a in shorter or len(a) == len(b) and any(a[:i] == b[:i] and a[i + 1 :] == b[i + 1 :] for i in range(len(a)))


def slow_groups(users: list[tuple]) -> set[tuple]:
    root = {u[0]: u[0] for u in users}

    def find(i: str) -> str:
        while root[i] != i:
            i = root[i]
        return i

    def clean(text: str | None) -> str:
        return (text or "").strip(" ").lower()

    for a in users:
        for b in users:
            mail = clean(a[3]) and clean(a[3]) == clean(b[3])
            names = [f"{clean(u[1])} {clean(u[2])}" if clean(u[1]) and clean(u[2]) else None for u in (a, b)]
            near = all(names) and a[4] and a[4] == b[4] and abs((a[5] - b[5]).days) <= 7 and close(*names)
            if mail or near:
                x, y = find(a[0]), find(b[0])
                root[max(x, y)] = min(x, y)
    groups: dict[str, list[str]] = {}
    for i in root:
        groups.setdefault(find(i), []).append(i)
    return {(i, g, len(m)) for g, m in groups.items() if len(m) > 1 for i in m}


def found(spark, users: list[tuple]) -> set[tuple]:
    return {tuple(r) for r in duplicate_accounts(spark.createDataFrame(users, USERS)).collect()}


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    users = []
    for i in range(400):
        first, last = rng.choice(["ann", "anna", "Ana", "an", "élo", "elo", " Bo ", ""]), rng.choice(["li", "lie", "lo", "Li ", None])
        mail = rng.choice([None, "", f"{i}@example.com", f"{i}@example.com", f" {rng.randrange(150)}@Example.com"])
        day = datetime.date(2024, 1, 1) + datetime.timedelta(days=rng.randrange(900))
        users.append((f"u{rng.random()}", first, last, mail, rng.choice(["UK", "USA", None, ""]), day))
    groups = found(spark, users)
    assert groups == slow_groups(users)
    assert len({g for _, g, _ in groups}) > 20


def test_chains_of_names_and_days(spark):
    day = datetime.date(2024, 3, 1)
    names = ["abcd", "abce", "abc", "bc", "xyz"]
    users = [(f"u{i}", n, "x", None, "UK", day + datetime.timedelta(days=7 * i)) for i, n in enumerate(names)]
    assert found(spark, users) == {(f"u{i}", "u0", 4) for i in range(4)} == slow_groups(users)


def test_no_users(spark):
    assert found(spark, []) == set()
