import hashlib

from pyspark.sql import functions as F
from linkstats.functions.text import is_blank, strip_ws, utf16_length
from linkstats.functions.urls import with_url_parts


def test_text_helpers(spark):
    rows = spark.createDataFrame([("a😀",), ("   \t",), ("",), (None,), (" x y ",)], "s string")
    out = rows.select(
        utf16_length("s").alias("n"), is_blank(F.col("s")).alias("blank"), strip_ws(F.col("s")).alias("stripped")
    ).collect()
    assert [r["n"] for r in out] == [3, 4, 0, None, 5]
    assert [r["blank"] for r in out] == [False, True, True, True, False]
    assert out[4]["stripped"] == "x y"


def test_urls_with_unusual_hosts(spark):
    cases = {
        "https://💩.la/": "xn--ls8h.la",
        " https://a.example/x　": "a.example",
        "https://a.example:" + "0" * 50 + "80/": "a.example",
        "https://a.example:99999/": None,
    }
    rows = with_url_parts(spark.createDataFrame([(url,) for url in cases], "url string"), "url", "valid", "host")
    assert {row["url"]: row["host"] for row in rows.collect()} == cases


def test_ipv4_hosts_are_written_out(spark):
    expected = {
        "http://127.1/": "127.0.0.1",
        "http://2130706433/": "127.0.0.1",
        "http://0x7f.0.0.1/": "127.0.0.1",
        "http://0X7F000001/": "127.0.0.1",
        "http://0300.0250.1/": "192.168.0.1",
        "http://1.2.3.4./": "1.2.3.4",
        "http://0/": "0.0.0.0",
        "http://255.255.255.255/": "255.255.255.255",
        "http://4294967296/": None,
        "http://256.1/": None,
        "http://1.2.3.256/": None,
        "http://1.2.3.4.5/": None,
        "http://09/": None,
        "http://a.1/": None,
        "https://💩.la/": "xn--ls8h.la",
    }
    urls = spark.createDataFrame([(u,) for u in expected], "url string")
    found = {r.url: r.host if r.ok else None for r in with_url_parts(urls, "url", "ok", "host").collect()}
    assert found == expected


def test_hosts_by_the_url_standard(spark):
    expected = {
        "android-app://com.Example.App/x": "com.Example.App",
        "android-app://é.App/x": "%C3%A9.App",
        "foo://a%20b/": "a%20b",
        "foo://a b/": None,
        "foo:///x": "",
        "foo://1.2.3.999/": "1.2.3.999",
        "http://[0:0:0:0:0:0:0:1]/": "[::1]",
        "http://[::]:80/": "[::]",
        "http://[2001:DB8:0:0:1:0:0:01]/": "[2001:db8::1:0:0:1]",
        "http://[1:0:0:2::]/": "[1:0:0:2::]",
        "http://[1::0:2:3:4:5:6]/": "[1::2:3:4:5:6]",
        "http://[0:1:2:3:4:5:6:7]/": "[0:1:2:3:4:5:6:7]",
        "http://[::ffff:192.168.0.1]/": "[::ffff:c0a8:1]",
        "foo://[::A]/": "[::a]",
        "http://[1:2:3]/": None,
        "http://[1::2::3]/": None,
        "http://[1:2:3:4:5:6:7::8]/": None,
        "http://[::1.2.3]/": None,
        "http://[::1.2.3.04]/": None,
        "http://[::12345]/": None,
        "http://[:1:2:3:4:5:6:7]/": None,
        "http://[::1/": None,
        "https://xn--/": None,
        "https://a.xn--abc-.de/": None,
        "https://xn--bcher-kva.example/": "xn--bcher-kva.example",
        "\u00a0https://a.example/x": None,
        "\x01 https://a.example/x \n": "a.example",
    }
    urls = spark.createDataFrame([(u,) for u in expected], "url string")
    parsed = with_url_parts(urls, "url", "ok", "host", white_space=False).collect()
    assert {r.url: r.host if r.ok else None for r in parsed} == expected
    typed = with_url_parts(urls.where("url like '%a.example/x%'"), "url", "ok", "host").collect()
    assert {r.host for r in typed} == {"a.example"}
