import hashlib

from pyspark.sql import functions as F
from linkstats.operators import links as ops
from linkstats.plans import inputs
from linkstats.plans import links as jobs
from linkstats.sources.links import check_link_keys
from linkstats.sources.schemas import LINK_CREATES, LINK_DELETES, LINK_PATCHES
from tests.helpers import as_dicts, frame, links

AS_OF = 10_000_000


def h(domain, code):
    return hashlib.sha256(f"{domain}:{code}".encode()).hexdigest()


def creates(spark, rows):
    return frame(spark, LINK_CREATES, [{"domain": "s.example", "url": "https://t.example/", **r} for r in rows])


def test_validate_creates(spark):
    rows = [
        {"seq": 1},
        {"seq": 2, "custom_code": "a b"},
        {"seq": 3, "custom_code": "x" * 51},
        {"seq": 4, "custom_code": "abc\n"},
        {"seq": 5, "expires_at": 0},
        {"seq": 6, "url": "https://", "user_id": "u" * 101},
        {"seq": 7, "url": "mailto:a@b.example", "custom_code": "Ok_-9", "expires_at": 1},
        {"seq": 8, "url": "not a url", "custom_code": "é"},
        {"seq": 9, "url": "  https://ok.example/path  ", "user_id": "😀" * 50},
        {"seq": 10, "url": None, "user_id": "😀" * 51},
    ]
    out = as_dicts(ops.validation_report(creates(spark, rows), "create"), "seq")
    assert {s: out[s]["broken"] for s in out} == {
        1: [], 2: ["custom_code"], 3: ["custom_code"], 4: ["custom_code"], 5: ["expires_at"],
        6: ["url", "user_id"], 7: [], 8: ["url", "custom_code"], 9: [], 10: ["url", "user_id"],
    }
    assert [out[s]["valid"] for s in (1, 2)] == [True, False]


def test_validate_patches_and_deletes(spark):
    patches = frame(spark, LINK_PATCHES, [
        {"seq": 1, "hash": "a" * 64},
        {"seq": 2, "hash": "", "url": "https://"},
        {"seq": 3, "hash": "a" * 101, "expires_at": -1, "user_id": "u" * 101},
    ])
    out = as_dicts(ops.validation_report(patches, "patch"), "seq")
    assert [out[s]["broken"] for s in (1, 2, 3)] == [[], ["hash", "url"], ["hash", "user_id", "expires_at"]]
    deletes = frame(spark, LINK_DELETES, [{"seq": 1, "hash": "x"}, {"seq": 2, "hash": ""}, {"seq": 3, "hash": "😀" * 51}])
    out = as_dicts(ops.validation_report(deletes, "delete"), "seq")
    assert [out[s]["broken"] for s in (1, 2, 3)] == [[], ["hash"], ["hash"]]


def test_create_links_rules(spark):
    existing = links(spark, [{"short_code": "held", "is_deleted": True}])
    batch = creates(spark, [
        {"seq": 1, "custom_code": "held"},
        {"seq": 2, "custom_code": "held", "domain": "other.example"},
        {"seq": 3, "custom_code": "twice"},
        {"seq": 4, "custom_code": "twice", "expires_at": 5},
        {"seq": 5},
        {"seq": 6, "url": "nope"},
    ])
    new_links, outcomes = ops.create_links(existing, batch, AS_OF, seed=1)
    out = as_dicts(outcomes, "seq")
    assert out[1]["error"] == 'Custom short code "held" already exists for domain s.example' and out[1]["hash"] == "held"
    assert out[2]["success"] and out[2]["short_url"] == "https://other.example/held"
    assert out[3]["success"] and out[3]["expires_at"] == AS_OF + 3_600_000
    assert not out[4]["success"] and out[4]["url"] is None
    assert out[5]["success"] and len(out[5]["short_code"]) == 8
    assert out[6]["error"] == "invalid: url" and out[6]["hash"] == "unknown"
    snapshot = new_links.collect()
    assert len(snapshot) == 4 and len({r["hash"] for r in snapshot}) == 4
    assert len({(r["short_code"], r["domain"]) for r in snapshot}) == 4
    assert all(r["hash"] == h(r["domain"], r["short_code"]) for r in snapshot)
    added = [r for r in snapshot if r["id"] > 1]
    assert {r["id"] for r in added} == {1 + 2, 1 + 3, 1 + 5} and all(r["user_id"] == "" for r in added)


def test_update_links_rules(spark):
    base = links(spark, [{"short_code": "a", "user_id": "owner", "attribute": "{}"}, {"short_code": "b", "is_deleted": True}])
    ha, hb = h("s.example", "a"), h("s.example", "b")
    patches = frame(spark, LINK_PATCHES, [
        {"seq": 1, "hash": ha, "user_id": "", "url": "https://one.example/"},
        {"seq": 2, "hash": ha, "url": "https://two.example/", "clear_attribute": True},
        {"seq": 3, "hash": ha},
        {"seq": 4, "hash": hb, "url": "https://x.example/"},
        {"seq": 5, "hash": ha.upper(), "url": "https://x.example/"},
        {"seq": 6, "hash": ha, "url": "https://"},
    ])
    new_links, outcomes = ops.update_links(base, patches, AS_OF)
    out = as_dicts(outcomes, "seq")
    assert [out[s]["error"] for s in range(1, 7)] == [
        None, None, "No fields to update", ops.NOT_FOUND, ops.NOT_FOUND, "invalid",
    ]
    rows = as_dicts(new_links, "short_code")
    assert (rows["a"]["url"], rows["a"]["user_id"], rows["a"]["attribute"], rows["a"]["updated_at"]) == (
        "https://two.example/", "", None, AS_OF,
    )
    assert rows["b"]["url"] == "https://t.example/x" and rows["b"]["updated_at"] == 0


def test_delete_and_expire(spark):
    base = links(spark, [
        {"short_code": "a"}, {"short_code": "b", "is_deleted": True},
        {"short_code": "n", "expires_at": None}, {"short_code": "z", "expires_at": 0},
        {"short_code": "p", "expires_at": AS_OF - 1}, {"short_code": "e", "expires_at": AS_OF},
    ])
    deletes = frame(spark, LINK_DELETES, [
        {"seq": 1, "hash": h("s.example", "a")}, {"seq": 2, "hash": h("s.example", "a")},
        {"seq": 3, "hash": h("s.example", "b")}, {"seq": 4, "hash": ""},
    ])
    new_links, outcomes = ops.delete_links(base, deletes, AS_OF)
    out = as_dicts(outcomes, "seq")
    assert [out[s]["success"] for s in range(1, 5)] == [True, True, False, False]
    assert out[4]["error"] == "invalid"
    rows = as_dicts(new_links, "short_code")
    assert rows["a"]["is_deleted"] and rows["a"]["updated_at"] == AS_OF
    assert rows["b"]["updated_at"] == 0
    swept_links, swept = ops.expire_links(base, AS_OF)
    assert sorted(r["short_code"] for r in swept.collect()) == ["p", "z"]
    _, again = ops.expire_links(swept_links, AS_OF)
    assert again.count() == 0


def test_daily_upkeep_keeps_keys_unique(spark, medium):
    final = jobs.link_upkeep_daily(spark, medium)
    rows = final.collect()
    assert len({r["hash"] for r in rows}) == len(rows)
    assert len({(r["short_code"], r["domain"]) for r in rows}) == len(rows)
    before = inputs.links(spark, medium).count()
    created = jobs.create_links(spark, medium).where("success").count()
    assert len(rows) == before + created
    assert all(hashlib.sha256(f"{r['domain']}:{r['short_code']}".encode()).hexdigest() == r["hash"] for r in rows if r["created_at"] == inputs.AS_OF)
    assert jobs.check_link_keys(spark, medium).count() == 0


def test_change_summary_counts_every_record(spark, small):
    out = as_dicts(jobs.change_batch_summary(spark, small), "kind")
    for kind, table in (("create", "link_creates"), ("update", "link_patches"), ("delete", "link_deletes")):
        assert out[kind]["total"] == inputs.table(spark, small, table).count()
        assert out[kind]["success"] + out[kind]["failed"] == out[kind]["total"]
    deleted = ops.delete_outcomes(inputs.links(spark, small), inputs.table(spark, small, "link_deletes"))
    successes, failures = ops.split_outcomes(deleted)
    assert (successes.count(), failures.count()) == (out["delete"]["success"], out["delete"]["failed"])


def test_key_check_reports_only_repeated_keys(spark):
    rows = links(spark, [{"short_code": "a"}, {"short_code": "b"}, {"short_code": "c"}])
    dup = rows.withColumn("id", F.col("id") + 10).where("short_code = 'a'")
    same_pair = rows.where("short_code = 'b'").withColumn("id", F.lit(20).cast("long")).withColumn("hash", F.lit("other"))
    out = {(r["key_name"], r["key_value"]): (r["n_rows"], r["ids"]) for r in check_link_keys(rows.unionByName(dup).unionByName(same_pair)).collect()}
    assert out == {("hash", h("s.example", "a")): (2, [1, 11]), ("code_domain", "s.example:a"): (2, [1, 11]),
                   ("code_domain", "s.example:b"): (2, [2, 20])}


def test_allocation_job_agrees_with_create_outcomes(spark, small):
    codes = {r["seq"]: r for r in jobs.allocate_codes(spark, small).collect()}
    created = {r["seq"]: r for r in jobs.create_links(spark, small).collect()}
    assert codes
    for seq, code in codes.items():
        assert code["success"] == created[seq]["success"]
        if code["success"]:
            assert (code["short_code"], code["hash"]) == (created[seq]["short_code"], created[seq]["hash"])
            assert len(code["short_code"]) == 8 + (code["attempt"] - 1) // 5


def test_daily_upkeep_equals_the_operator_chain(spark, small):
    links = inputs.links(spark, small)
    links, _ = ops.create_links(links, inputs.table(spark, small, "link_creates"), inputs.AS_OF, jobs.CODE_SEED)
    links, _ = ops.update_links(links, inputs.table(spark, small, "link_patches"), inputs.AS_OF)
    links, _ = ops.delete_links(links, inputs.table(spark, small, "link_deletes"), inputs.AS_OF)
    expected, _ = ops.expire_links(links, inputs.AS_OF)
    assert sorted(jobs.link_upkeep_daily(spark, small).collect()) == sorted(expected.collect())
