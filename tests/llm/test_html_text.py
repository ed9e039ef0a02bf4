"""Templates of made-up hosts: what repeats in them goes, articles stay whole."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quire.llm.html_text import extract_text, page_text, page_tokens, token_vectors, valid_classes


def texts(spark, htmls, **columns):
    pages = spark.createDataFrame(list(enumerate(htmls)), "page_id int, html string").withColumn(
        "url", F.lit("https://a.example/x"))
    found = extract_text(pages.withColumns({name: F.lit(value) for name, value in columns.items()}))
    assert set(found.columns) == {"page_id", "html", "url", "text", *columns}
    return [row.text for row in found.orderBy("page_id").collect()]


def test_long_advert_beside_short_articles_goes(spark):
    advert = "<div class=x>" + "<p>Buy this now, it is very good. " * 30 + "</div>"
    pages = [f"<body>{advert}<div class=c><h1>Title {i}</h1><p>News of day {i}.</div>" for i in range(20)]
    assert texts(spark, pages, host="kept", template="kept") == [f"Title {i}\nNews of day {i}." for i in range(20)]


def test_notices_that_rotate_go(spark):
    notices = ["Our shop is open today", "Read our new book", "Meet us at the fair"]
    pages = [f"<body><div class=x><p>{notices[i % 3]}</div><div class=c><p>News {i} of the day</div>" for i in range(30)]
    assert texts(spark, pages) == [f"News {i} of the day" for i in range(30)]


def test_rare_layout_has_its_own_template(spark):
    pages = [f"<body><div class=c><p>News {i} of the day</div>" for i in range(400)]
    pages += [f"<body><div class=other><p>Report {i}</div><div class=y>Written by us</div>" for i in range(3)]
    assert texts(spark, pages)[400:] == ["Report 0", "Report 1", "Report 2"]


def test_copied_articles_and_shared_passages_stay(spark):
    shared = "<p>This text may be used freely.</p>"
    frame = "<body><div class=x>Our site</div><article><h1>Title {0}</h1><div class=c><p>News {0}</p>{1}</div></article>"
    pages = [frame.format(max(i, 6), shared) for i in range(12)]
    assert texts(spark, pages) == [f"Title {max(i, 6)}\nNews {max(i, 6)}\nThis text may be used freely."
                                   for i in range(12)]
    same = ["<body><div class=c><p>One article, many times</div>"] * 5
    assert texts(spark, same) == ["One article, many times"] * 5


def test_odd_and_empty_tables(spark):
    assert texts(spark, [None, "", "</div></p>", "a<b", "&amp;&#0;&bogus;", "x", "x"])[3:4] == ["a<b"]
    empty = spark.createDataFrame([], "page_id int, url string, html string")
    assert extract_text(empty).collect() == []


def test_nested_regions_take_linear_time():
    # Made-up broken markup of a megabyte.
    assert len(page_text("<div>a" * 150_000).split("\n")) == 150_000


def test_classes_equal_those_of_whole_vectors(spark):
    pages = [f"<body><div class=x>Same<p>{'Even' if i % 2 else 'Odd'}<p>{'Even' if i % 2 else 'Odd'} too</div>"
             f"<div><p>{('Swap', 'Turn')[i % 2 == 0]}<p>{('Turn', 'Swap')[i % 2 == 0]}<p>News {i}</div>" for i in range(10)]
    vectors = defaultdict(Counter)
    for number, html in enumerate(pages):
        for region, block, _, times, *_ in page_tokens(html):
            vectors[region, block][number] = times
    whole = defaultdict(set)
    for token, vector in vectors.items():
        if len(vector) >= 3:
            whole[tuple(sorted(vector.items()))].add(token)
    tokens = token_vectors(spark.createDataFrame([("h", html) for html in pages], "host string, html string"))
    found = defaultdict(set)
    for row in tokens.where("pages >= 3").collect():
        found[row.vector_low, row.vector_high].add((row.region, row.block))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, whole.values()))
    # Of each class, the tokens with the same rank on the two pages that are compared.
    places = {number: {token[:2]: token[4] for token in page_tokens(html)} for number, html in enumerate(pages)}
    prints = {number: page_tokens(html)[0][2] for number, html in enumerate(pages)}
    expected = set()
    for vector, members in whole.items():
        first, last = (choose((number for number, _ in vector), key=prints.get) for choose in (min, max))
        expected |= {one for one, other in zip(*(sorted(members, key=places[page].get) for page in (first, last)),
                                               strict=True) if one == other}
    assert {(row.region, row.block) for row in valid_classes(tokens, 3).collect()} == expected
    assert expected < set().union(*whole.values())
