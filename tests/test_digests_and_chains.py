"""Owner digests, returning visitors, merged click stores and chains of short links."""

import random
from datetime import date

import helpers
from linkstats.functions.time import DAY_MS
from linkstats.operators.chains import trace_chains
from linkstats.operators.digests import WEEK_MS, owner_digest, visitor_retention
from linkstats.sources.merging import merge_click_stores

AS_OF = 10 * WEEK_MS


def test_owner_digest_counts_for_the_present_owner(spark):
    links = helpers.links(spark, [
        {"hash": "a", "user_id": "ann"},
        {"hash": "b", "user_id": "ann", "is_deleted": True},
        {"hash": "c", "user_id": "ann", "expires_at": AS_OF + DAY_MS},
        {"hash": "c", "user_id": "bob", "is_deleted": True},  # its code was given out again
        {"hash": "d", "user_id": "bob", "expires_at": AS_OF - 1},
        {"hash": "e", "user_id": ""},
    ])
    seen = [("a", "1", AS_OF - 1, 2), ("a", "2", AS_OF - WEEK_MS, 1), ("b", "1", AS_OF - 5, 9), ("a", "3", AS_OF - WEEK_MS - 1, 4),
            ("a", "4", AS_OF, 50), ("a", "5", AS_OF - 2 * WEEK_MS - 1, 50), ("e", "6", AS_OF - 1, 50), ("gone", "7", AS_OF - 1, 50)]
    names = ["hash", "ip", "ts_ms", "sample_interval"]
    clicks = helpers.clicks(spark, [{"user_id": "earlier owner", **dict(zip(names, row))} for row in seen])
    found = {row.user_id: row for row in owner_digest(clicks, links, AS_OF).collect()}
    assert set(found) == {"ann", "bob"}
    assert [(link.hash, link.clicks) for link in found["ann"].top_links] == [("b", 9), ("a", 3)]
    assert tuple(found["ann"])[1:4] + tuple(found["ann"])[5:] == (12, 4, 2, 2, 1, 1)
    assert tuple(found["bob"])[1:] == (0, 0, 0, [], 0, 0, 0)
    assert len(owner_digest(clicks, links, AS_OF, top=1).where("user_id = 'ann'").first().top_links) == 1


def test_visitors_return_in_later_weeks(spark):
    monday = 4 * DAY_MS  # 1970-01-05
    seen = [("x", monday), ("x", monday + WEEK_MS - 1), ("x", monday + 2 * WEEK_MS), ("y", monday + 5), ("z", monday + WEEK_MS), ("w", monday - 1)]
    found = visitor_retention(helpers.clicks(spark, [{"ip": ip, "ts_ms": ts, "sample_interval": 3} for ip, ts in seen]))
    assert sorted(map(tuple, found.collect())) == [
        (date(1969, 12, 29), 0, 1, 1, 3, 1.0),
        (date(1970, 1, 5), 0, 2, 2, 9, 1.0),
        (date(1970, 1, 5), 2, 2, 1, 3, 0.5),
        (date(1970, 1, 12), 0, 1, 1, 3, 1.0),
    ]


def test_chains_match_a_walk_from_link_to_link(spark):
    pick = random.Random(3)
    size = 60
    url = [f"https://s.example/c{pick.randint(1, size + 8)}" for _ in range(size)]
    url[:40] = [f"https://s.example/c{i + 2}" for i in range(40)]  # a long chain
    url[45:50] = [f"https://s.example/c{i}" for i in (47, 48, 46, 49, 51)]  # circles of three and one
    dead = {7, 55}
    links = helpers.links(spark, [{"url": to, "hash": f"c{i + 1}", "is_deleted": i + 1 in dead} for i, to in enumerate(url)])
    known, expected = {f"https://s.example/c{i + 1}": i for i in range(size)}, {}
    for start in range(size):
        if start + 1 in dead or url[start] not in known:
            continue
        at, met = start, []
        while at not in met and at + 1 not in dead:
            met.append(at)
            if url[at] not in known:
                break
            at = known[url[at]]
        outcome = "dead" if at + 1 in dead else "loop" if url[at] in known else "ok"
        expected[f"c{start + 1}"] = (outcome, url[at] if outcome == "ok" else None, len(met))
    found = {row.hash: tuple(row)[1:] for row in trace_chains(links, AS_OF).collect()}
    assert found == expected and {row[0] for row in found.values()} == {"ok", "dead", "loop"}
    assert trace_chains(links.limit(0), AS_OF).count() == 0
