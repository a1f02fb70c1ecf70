"""Archive conversion and surrogates. All records, names and numbers are made up for these tests."""

import gzip
import uuid

from carepanel.llm import pii, warc
from carepanel.session import checkpoint_dir


def test_both_arc_versions(spark):
    body = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    one = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    data = b"filedesc://a 0.0.0.0 1996 text/plain %d\n%s\n" % (len(one), one)
    for url, payload in (("http://a/b c", b"first\n"), ("dns:a", b"")):
        content = (body if url[0] == "h" else b"") + payload
        data += b"%s 1.2.3.4 20010203040506 text/html %d\n%s\n" % (
            url.encode(), len(content), content)
    got = list(warc.parse_arc(data))
    assert [(r[0], r[4], r[5]) for r in got] == [("http://a/b c", 1, body + b"first\n"),
                                                 ("dns:a", 1, b"")]
    two = b"2 0 x\nURL ... Archive-length\n"
    data = (b"filedesc://a 0.0.0.0 1996 text/plain 200 - - 0 a.arc %d\n%s\n" % (len(two), two)
            + b"http://a 1.2.3.4 2001 text/html 200 - - 0 a.arc 3\nxyz\n")
    assert [(r[0], r[4], r[5]) for r in warc.parse_arc(data)] == [("http://a", 2, b"xyz")]


def test_repeated_payloads_become_revisits(spark):
    rows = [("http://a", "1.1.1.1", "20010203040506", "text/html", 1, b"HTTP/1.1 200\r\nN: %d\r\n\r\n"
             % i, p, "a.arc", i) for i, p in enumerate([b"x\r\n\r\ny" * 200, b"s", b"s", b"",
                                                        b"x\r\n\r\ny" * 200])]
    records = spark.createDataFrame(rows, warc._ARC)
    path = f"{checkpoint_dir(spark)}/warc-test-{uuid.uuid4().hex}"
    order = warc.http_field("http_head", "N").cast("long")
    warc.write_warc(warc.to_warc(records, order), path)
    got = warc.archive_index(warc.read_warc(spark, path)).select(
        order.alias("n"), "record_type", "payload_bytes",
        warc.http_field("refers_to_head", "N").alias("first")).collect()
    assert sorted(map(tuple, got)) == [(0, "revisit", 1200, "4"), (1, "response", 1, None),
                                       (2, "response", 1, None), (3, "response", 0, None),
                                       (4, "response", 1200, None)]
    assert warc._unpacked(gzip.compress(b"a") + gzip.compress(b"b")) == b"ab"


def test_surrogates_keep_kind_format_and_coreference(spark):
    texts = ["Mr. John Smith and Mrs Anna Smith, +1 (212) 555-0100 or +1 212 555 0100",
             "card 4111 1111 1111 1111, a.b@c.org, A.B@c.org; 10.0.0.1", None, "", "nothing here 12"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in pii.replace_personal_data(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(5)] == [4, 4, 0, 0, 0]
    assert [got[i].text for i in (2, 3, 4)] == texts[2:]
    for secret in ("John", "Smith", "Anna", "555", "4111 1111", "a.b@", "10.0.0.1"):
        assert secret not in got[0].text + got[1].text
    title, given, family, _, other, woman, same, *_ = got[0].text.replace(",", "").split(" ")
    assert (title, other) == ("Mr.", "Mrs") and family == same
    assert given in pii.GIVEN[("male", "latin")] and woman in pii.GIVEN[("female", "latin")]
    first, second = got[0].text.split(", ")[1].split(" or ")
    assert [c for c in first if c.isdigit()] == [c for c in second if c.isdigit()]


def test_colliding_surrogates_are_drawn_again(spark):
    names = [("male latin", f"Name{i}") for i in range(60)]
    found = pii.surrogates(spark.createDataFrame(names, "kind string, value string"), "k").collect()
    assert len(found) == 60 == len({r.surrogate for r in found})


def test_long_secrets_are_replaced_to_their_end(spark):
    secret = "".join(f"Qz{i:03d}" for i in range(200))      # made up for this test
    docs = spark.createDataFrame([(1, f"token={secret} ends")], "doc_id long, text string")
    got = pii.replace_personal_data(docs, "key").first()
    new = got.text.removeprefix("token=").removesuffix(" ends")
    assert got.n_replaced == 1 and len(new) == len(secret) == 1000
    assert not any(secret[i:i + 5] == new[i:i + 5] for i in range(0, 1000, 5))


def test_names_are_replaced_wherever_they_stand_in_their_document(spark):
    # Names made up for this test.
    texts = ["Mr. John Smith called. Smith said: John Smith's car, SMITH! Smithson, a.smith@b.org",
             "Smith stands without a title here, 10.0.0.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pii.replace_personal_data(docs, "key").collect()}
    _, given, family, *_ = got[0].text.replace(".", "").split(" ")
    assert got[0].text.startswith(
        f"Mr. {given} {family} called. {family} said: {given} {family}'s car, {family.upper()}! "
        "Smithson, ")
    assert got[0].n_replaced == 5 and got[1].text.startswith(texts[1][:-8])


def test_surrogates_of_short_and_masked_values(spark):
    """All values are made up for this test."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [("email", f"{a}@{b}.com") for a in letters for b in letters]
    rows += [("secret", v) for v in ("********", "******", "пароль", "密码密码密码", "------")]
    got = pii.surrogates(spark.createDataFrame(rows, "kind string, value string"), "k").collect()
    values, new = {r.value for r in got}, {r.surrogate for r in got}
    assert len(got) == len(new) == len(rows) and not values & new


def test_long_hex_keys_are_replaced(spark):
    key = "0123456789abcdef" * 8      # made up for this test
    df = spark.createDataFrame([(1, f"key {key} end")], "doc_id long, text string")
    row = pii.replace_personal_data(df, "k").first()
    assert row.n_replaced == 1 and key[:32] not in row.text and row.text.endswith(" end")
