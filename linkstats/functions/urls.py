"""URL parsing as native column expressions.

Follows the WHATWG URL Standard closely enough for referrer reporting and
input validation, without a per-row Python parser:

- leading and trailing C0 controls and spaces are stripped (validation strips
  other white space too), tabs and newlines removed anywhere;
- a scheme is required (``//host/x`` and ``not a url`` fail);
- special schemes (http, https, ws, wss, ftp, file) skip any run of slashes or
  backslashes before the authority and need a non-empty host (except file);
  other schemes have a host only after ``//``;
- credentials and the port are dropped; a port must be digits up to 65535;
- the host of a special scheme is percent-decoded, lower-cased and, when it has
  non-ASCII characters, converted label by label to punycode with ``java.net.IDN``
  (through ``try_reflect``, so a bad label yields null instead of an error);
  other schemes keep their host as written, non-ASCII characters percent-encoded;
- forbidden host code points make the URL invalid, and a host ending in a
  number must be an IPv4 address, which is written out as four decimal parts;
- IPv6 addresses are checked and written in their shortest form.

Known gap: IDNA 2003 mapping (``java.net.IDN``) instead of UTS 46, which keeps
a few characters that the former replaces, such as the German sharp s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions.text import strip_ws

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
SPECIAL_SCHEMES = ["http", "https", "ws", "wss", "ftp", "file"]
# java.net.IDN.ALLOW_UNASSIGNED: accept characters newer than its tables, such as emoji.
_NEW_CHARACTERS = 1
# Code points that may not appear in a host (WHATWG "forbidden domain code point").
_FORBIDDEN_HOST = r"[\x00-\x20#%/:<>?@\[\\\]^|\x7f]"
# The same for hosts of other schemes ("forbidden host code point").
_FORBIDDEN_OPAQUE = r"[\x00\t\n\r #/:<>?@\[\\\]^|]"
# A punycode label that encodes nothing.
_EMPTY_PUNYCODE = r"(^|\.)xn--([^.]*-)?(\.|$)"


def _ipv4_value(host: Column) -> Column:
    """The 32-bit address that ``host`` stands for, or null if it is none.

    Up to four parts, each decimal, octal (``0..``) or hex (``0x..``); the last
    one fills all bytes that the others leave.
    """
    parts = F.split(F.regexp_replace(host, r"\.$", ""), r"\.")
    count = F.size(parts)

    def number(part: Column) -> Column:
        return (
            F.when(part.rlike(r"^0x0*[0-9a-f]{0,8}$"), F.conv(F.concat(F.lit("0"), F.regexp_replace(part, "^0x0*", "")), 16, 10))
            .when(part.rlike(r"^0+[0-7]{0,11}$"), F.conv(part, 8, 10))
            .when(part.rlike(r"^[1-9][0-9]{0,9}$"), part)
            .cast("long")
        )

    last = number(F.element_at(parts, -1))
    value = F.when((count <= 4) & (last < F.pow(F.lit(256.0), 5 - count)), last)
    for i in range(3):
        part = number(F.get(parts, F.lit(i)))
        value = value + F.when(count <= i + 1, F.lit(0)).when(part <= 255, part * 256 ** (3 - i))
    return value


def _ipv6_parts(host: Column) -> Column:
    """The eight parts of an IPv6 address in brackets, or null if it is none.

    In brackets Java takes nothing else, so it never looks a name up.  An address
    that stands for an IPv4 one comes back as that.
    """
    literal = host.rlike(r"^\[(?!.*(\.0[0-9]|:0[0-9]+\.))[0-9A-Fa-f:.]+\]$")
    # Checked outside, as Java takes a null for this machine.
    read = F.when(literal, F.try_reflect(F.lit("java.net.InetAddress"), F.lit("getByName"), host))
    parts = F.substring_index(read, "/", -1)
    octet = lambda i: F.get(F.split(parts, r"\."), F.lit(i)).cast("int")
    pair = lambda i: F.lower(F.hex(octet(i) * 256 + octet(i + 1)))
    return F.when(parts.contains("."), F.concat_ws(":", F.lit("0:0:0:0:0:ffff"), pair(0), pair(2))).otherwise(parts)


def _shortest_ipv6(parts: Column) -> Column:
    """An IPv6 address without the first of its longest runs of two or more zeros."""
    short = F.when(parts.isNull(), F.lit(None))
    for run in range(8, 1, -1):
        zeros = rf"(?:^|:)0(?::0){{{run - 1}}}(?:$|:)"
        short = short.when(parts.rlike(zeros), F.regexp_replace(parts, rf"^(.*?){zeros}(.*)$", "$1::$2"))
    return F.concat(F.lit("["), short.otherwise(parts), F.lit("]"))


def _percent_encoded(host: Column) -> Column:
    """A host with its non-ASCII characters as percent escapes."""
    encoded = F.try_reflect(F.lit("java.net.URLEncoder"), F.lit("encode"), host, F.lit("UTF-8"))
    return F.when(host.rlike(r"[^\x20-\x7e]"), F.replace(encoded, F.lit("%25"), F.lit("%"))).otherwise(host)


def _clean(url: Column, white_space: bool = True) -> Column:
    stripped = F.regexp_replace(strip_ws(url) if white_space else url, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.regexp_replace(stripped, r"[\t\n\r]", "")


def with_url_parts(df: DataFrame, url: str, valid: str, host: str, white_space: bool = True) -> DataFrame:
    """Add columns ``valid`` and ``host`` parsed from the URL column ``url``.

    ``white_space`` strips all white space around it first, as for input typed by people.

    ``valid`` is true when the text parses as an absolute URL and false
    (never null) for null input.  ``host`` is the ASCII host, the
    empty string when the URL has no host, and null when it is invalid.  The
    parse is a chain of narrow projections, so each intermediate value is
    computed once per row and the whole chain stays in generated code.
    """
    tmp = [f"_u{i}_{url}" for i in range(11)]
    s, scheme, auth, raw_host, port_tail, decoded, ipv6, ascii_host, ok, number, final_host = tmp
    df = df.withColumn(s, _clean(F.col(url), white_space))
    df = df.withColumns(
        {
            scheme: F.when(F.col(s).rlike(_SCHEME), F.lower(F.regexp_extract(F.col(s), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))),
            auth: F.when(
                F.lower(F.regexp_extract(F.col(s), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)).isin(SPECIAL_SCHEMES),
                F.regexp_extract(F.col(s), _SCHEME + r"[/\\]*([^/\\?#]*)", 1),
            )
            .when(F.col(s).rlike(_SCHEME + "//"), F.regexp_extract(F.col(s), _SCHEME + r"//([^/?#]*)", 1))
            .otherwise(F.lit("")),
        }
    )
    hostport = F.regexp_replace(F.col(auth), r"^.*@", "")
    df = df.withColumns(
        {
            raw_host: F.regexp_extract(hostport, r"^(\[[^\]]*\]|[^:]*)", 1),
            port_tail: F.regexp_extract(hostport, r"^(\[[^\]]*\]|[^:]*)(.*)$", 2),
        }
    )
    special = F.col(scheme).isin(SPECIAL_SCHEMES)
    df = df.withColumn(
        decoded,
        F.when(
            special & F.col(raw_host).contains("%"),
            F.try_reflect(
                F.lit("java.net.URLDecoder"), F.lit("decode"),
                F.replace(F.col(raw_host), F.lit("+"), F.lit("%2B")), F.lit("UTF-8"),
            ),
        ).otherwise(F.col(raw_host)),
    )
    df = df.withColumn(ipv6, F.when(F.col(decoded).startswith("["), _ipv6_parts(F.col(decoded))))
    df = df.withColumn(
        ascii_host,
        F.when(F.col(decoded).startswith("["), _shortest_ipv6(F.col(ipv6)))
        .when(~special, _percent_encoded(F.col(decoded)))
        .otherwise(
            F.lower(
                F.when(
                    F.col(decoded).rlike(r"[^\x00-\x7f]"),
                    F.try_reflect(F.lit("java.net.IDN"), F.lit("toASCII"), F.lower(F.col(decoded)), F.lit(_NEW_CHARACTERS)),
                ).otherwise(F.col(decoded))
            )
        ),
    )
    h = F.col(ascii_host)
    port_digits = F.regexp_replace(F.col(port_tail), r"^:0*", "")
    port_ok = F.col(port_tail).rlike(r"^(:[0-9]*)?$") & (
        (F.length(port_digits) == 0) | ((F.length(port_digits) <= 5) & (port_digits.cast("int") <= 65535))
    )
    is_ipv6 = F.col(decoded).startswith("[")
    ends_in_number = special & F.regexp_extract(h, r"([^.]*)\.?$", 1).rlike(r"^([0-9]+|0[xX][0-9a-fA-F]*)$")
    df = df.withColumn(number, F.when(ends_in_number & ~is_ipv6, _ipv4_value(h)))
    octets = [F.shiftright(F.col(number), shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]
    df = df.withColumn(final_host, F.when(F.col(number).isNotNull(), F.concat_ws(".", *octets)).otherwise(h))
    host_ok = (
        h.isNotNull()
        & F.when(is_ipv6, F.lit(True))
        .when(special, ~h.rlike(_FORBIDDEN_HOST) & ~h.rlike(_EMPTY_PUNYCODE))
        .otherwise(~F.col(decoded).rlike(_FORBIDDEN_OPAQUE))
        & (~ends_in_number | is_ipv6 | F.col(number).isNotNull())
    )
    needs_host = special & (F.col(scheme) != "file")
    empty_host = F.col(raw_host) == ""
    df = df.withColumn(
        ok,
        F.coalesce(
            F.col(url).isNotNull() & F.col(scheme).isNotNull() & port_ok
            & F.when(empty_host, ~needs_host).otherwise(host_ok),
            F.lit(False),
        ),
    )
    # Emit the result through a one-row generator: a later filter on it is
    # evaluated on the computed column instead of being pushed down and
    # inlined back into every step of the parse.
    result = F.struct(F.col(ok).alias(valid), F.when(F.col(ok), F.when(empty_host, F.lit("")).otherwise(F.col(final_host))).alias(host))
    df = df.select("*", F.inline(F.array(result)))
    return df.drop(*tmp)


# Plain http(s) URLs whose host is dot-separated ASCII labels ending in a
# label that starts with a letter, followed directly by a path, query,
# fragment or the end: for these the host is simply the lower-cased match.
# Anything else (spaces, credentials, ports, trailing dots, other schemes,
# non-ASCII) goes through the full parse.
_PLAIN_HTTP_HOST = r"^(?i:https?)://([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z][A-Za-z0-9-]*)(?:[/?#]|$)"


def with_referrer_host(df: DataFrame, referer: str, out: str) -> DataFrame:
    """Add ``out``: the referrer's host, or ``direct`` when missing,
    unparsable or hostless.

    Most referrers are plain ``http(s)://host/...``; one anchored regex
    settles those, and only the rest enter the full parse (whose steps
    return at once on null input).
    """
    fast, url, v, h = f"_rf_{out}", f"_ru_{out}", f"_rv_{out}", f"_rh_{out}"
    df = df.withColumn(fast, F.nullif(F.lower(F.regexp_extract(F.col(referer), _PLAIN_HTTP_HOST, 1)), F.lit("")))
    df = df.withColumn(url, F.when(F.col(fast).isNull(), F.col(referer)))
    df = with_url_parts(df, url, v, h, white_space=False)
    host = F.coalesce(F.col(fast), F.when(F.col(v) & (F.col(h) != ""), F.col(h)), F.lit("direct"))
    return df.withColumn(out, host).drop(fast, url, v, h)


def is_http_url(url: Column) -> Column:
    """True when the URL uses http or https (the only targets a page may link)."""
    return F.lower(F.regexp_extract(_clean(url), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)).isin("http", "https")


def url_query(url: Column) -> Column:
    """What follows the first ``?`` of a URL, without the fragment; empty if there is none."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def form_decode(text: Column) -> Column:
    """Decode form-urlencoded text as the WHATWG URL Standard does.

    ``+`` is a space and percent escapes are bytes of UTF-8; invalid bytes become
    U+FFFD and malformed escapes stay as they are.
    """
    spaced = F.translate(text, "+", " ")
    pieces = F.regexp_extract_all(spaced, F.lit(r"%[0-9A-Fa-f]{2}|[^%]+|%"), F.lit(0))
    escape = lambda piece: piece.rlike(r"^%[0-9A-Fa-f]{2}$")
    as_hex = F.transform(pieces, lambda piece: F.when(escape(piece), F.substring(piece, 2, 2)).otherwise(F.hex(piece)))
    decoded = F.make_valid_utf8(F.unhex(F.array_join(as_hex, "")).cast("string"))
    return F.when(text.contains("%"), decoded).otherwise(spaced)


def form_values(query: Column, names: list[str]) -> Column:
    """The value of the first pair of each name in a form-urlencoded query; null for a name it lacks.

    Only pairs that have one of ``names``, or escapes that may hide one, are decoded.
    """
    name = lambda pair: F.substring_index(pair, "=", 1)
    pairs = F.filter(F.split(query, "&"), lambda pair: name(pair).isin(names) | name(pair).contains("%"))
    read = lambda pair: F.struct(form_decode(name(pair)).alias("name"), form_decode(F.regexp_replace(pair, "^[^=]*=?", "")).alias("value"))
    found = F.transform(pairs, read)
    first = lambda wanted: F.get(F.filter(found, lambda pair: pair["name"] == wanted), F.lit(0))["value"]
    return F.array(*(first(wanted) for wanted in names))
