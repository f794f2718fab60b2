"""Related headliners against a plain count of common customers, on made-up tickets."""

import random
from collections import defaultdict

import pytest

from stagehand.operators import related
from tests.builders import rows, tables, ts


def plain(fans, top=5):
    out = []
    for a, mine in fans.items():
        shared = sorted((-len(mine & theirs), b) for b, theirs in fans.items() if b != a and mine & theirs)[:top]
        out += [(a, i, b, -n) for i, (n, b) in enumerate(shared, 1)]
    return sorted(out)


@pytest.mark.parametrize("many", [2, 6, 1000])
@pytest.mark.parametrize("everywhere", [0, 1, 70])
def test_equal_to_brute_force(spark, monkeypatch, many, everywhere):
    """With customers who saw every headliner, or half of them, among ordinary ones."""
    monkeypatch.setattr(related, "BLOCK", 7)
    rng = random.Random(many + everywhere)
    names = [f"act {i % 36:02}" for i in range(40)]  # some names belong to two acts
    start = ts("2024-05-01 19:00")
    bought = [(g, f"c{rng.randrange(60)}") for g in range(40) for _ in range(rng.randrange(4))]
    bought += [(g, f"everywhere {c}") for c in range(everywhere) for g in range(40) if c == 0 or rng.random() < .5]
    t = tables(spark, act=[(i, n, None, 1) for i, n in enumerate(names)], venue=[(1, "v", 1, 10)],
               gig=[(g, 1, "t", start, "C" if g == 5 else "G") for g in range(40)],
               act_gig=[(g, g, 1, start, 60) for g in range(40)] + [(1, 0, 1, start, 60), (2, 0, 1, start, 30)],
               ticket=[(i, g, c, None, "A", 1) for i, (g, c) in enumerate(bought + bought[:50])])
    fans = defaultdict(set)
    for g, c in bought:
        for act in {g, 1} if g == 0 else {g} - {5}:
            fans[names[act]].add(c)
    assert rows(related.related_headliners(t, many=many), "actname", "rank") == plain(fans)


def test_pairs_are_listed_only_for_customers_of_few_names(spark, monkeypatch):
    """40 customers of 30 out of 60 headliners each would make 17,400 pairs."""
    listed = []
    plainly = related._listed_pairs
    monkeypatch.setattr(related, "_listed_pairs", lambda fans: listed.append(fans) or plainly(fans))
    start = ts("2024-05-01 19:00")
    bought = [(g, f"c{c}") for c in range(40) for g in range(60) if (g + c) % 2]
    t = tables(spark, act=[(i, f"act {i:02}", None, 1) for i in range(60)], venue=[(1, "v", 1, 10)],
               gig=[(g, 1, "t", start, "G") for g in range(60)], act_gig=[(g, g, 1, start, 60) for g in range(60)],
               ticket=[(i, g, c, None, "A", 1) for i, (g, c) in enumerate(bought)])
    fans = {f"act {g:02}": {c for h, c in bought if h == g} for g in range(60)}
    assert rows(related.related_headliners(t), "actname", "rank") == plain(fans)
    assert listed[0].isEmpty()
