"""Web pages: archives that read back exactly, and main texts by template."""

import hashlib

from pyspark.sql import functions as F

from civiclake.llm import archive, pages

SCHEMA = "page_id long, url string, html string"


def made_up(spark):
    """Invented pages: repeated payloads, short ones, NULLs and a repeated row."""
    long = "<p>é " + "text " * 60
    rows = [(5, "http://a/\n1", long), (2, None, long), (9, "http://b/", long), (3, "http://c/", "x"), (4, "http://c/", "x"), (6, "http://d/", None)]
    return rows, spark.createDataFrame([*rows, rows[2], (None, None, "y" * 200)], SCHEMA).repartition(3)


def test_archives_read_back(spark, work_dir, monkeypatch):
    monkeypatch.setattr(archive, "FRAME_BYTES", 700)
    rows, table = made_up(spark)
    index = archive.write_bundles(table, f"file://{work_dir}/archive")
    found = archive.read_records(index).collect()
    assert len(found) == 8
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = next(r for r in found if r.page_id == page_id)
        repeated = page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 2) if repeated else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert bytes(row.payload) == (b"" if repeated else payload)
    one = archive.selected(index, F.col("page_id") == 2).collect()
    assert [(r.page_id, bytes(r.payload).decode()) for r in one] == [(2, rows[1][2])]


def test_bundle_is_plain_zstandard(work_dir):
    import zstandard

    bundle = archive.BundleWriter(f"file://{work_dir}", "one")
    records = [archive.format_record(i, None, "text", "d", 4, None, "1970-01-01T00:00:00Z") for i in range(3)]
    for record in records:
        bundle.add(record)
        bundle._end_frame()
    bundle.close()
    with open(f"{work_dir}/one.warc.zst", "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole == b"".join(records)


def template(title: str, text: str) -> str:
    return (
        f'<html><head><title>{title}</title></head><body><div id="top">The Site</div><div class="main-menu"><a>Home</a></div>'
        f"<div><h2>{title}</h2><p>{text}<p>more &lt;of&gt;<br>it<div>Share this page</div></div><footer>{title}</footer>"
    )


def test_template_is_learned_from_pages_of_a_host():
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta"]
    texts = pages.extract_group([template(word, f"{word} story " * 12) for word in words])
    assert texts == [f"{word} {' '.join([word, 'story'] * 12)} more <of> it" for word in words]


def test_declared_article_is_whole(spark):
    html = '<nav>menu</nav><div class="ad">buy</div><article><h1>Head</h1><p><b>one &amp; two<br><p>three</p><script>var a="</p>";</script></article>end'
    table = spark.createDataFrame([(1, "http://a/x", html), (2, None, None), (3, "http://a/y", ""), (4, "bad url", "<p")], SCHEMA)
    found = {row.page_id: row.text for row in pages.extract_main_text(table).collect()}
    assert found == {1: "Head one & two three", 2: "", 3: "", 4: "<p"}
    assert pages.extract_main_text(table.limit(0)).isEmpty()


def test_broken_markup_costs_no_more_than_its_length():
    for page in ("<div>" * 20000, "<a b='" * 20000, "<p>" * 20000 + "x", "<!-- " * 20000, "<a " + "'<b' " * 20000):
        pages.extract_group([page])


def test_attributes_of_any_length_and_number_are_no_text():
    image = f'<img src="data:image/png;base64,{"A" * 9000}">'
    many = "<div " + " ".join(f'data-{i}="<{i}>"' for i in range(100)) + ">"
    assert pages.extract_group([f"<article>{many}one{image}</div> two</article>"]) == ["one two"]


def test_only_text_equal_to_the_template_is_dropped():
    notice = "<p>All rights to this story are reserved by the paper.</p>"
    made = [f"<article>{notice}<p>{f'first {i} ' * 20}</p><p>{f'second {i} ' * 20}</p></article>" for i in range(20)]
    made.append(f"<article><p>{'other first ' * 40}</p><p>{'other second ' * 40}</p></article>")
    texts = pages.extract_group(made)
    assert texts[7] == " ".join(["first 7"] * 20 + ["second 7"] * 20)
    assert texts[20] == " ".join(["other first"] * 40 + ["other second"] * 40)


def test_siblings_are_matched_by_what_they_hold():
    seed, page = pages.parse("<div><p>a</p><ul><li>b</ul></div>"), pages.parse("<div>new</div><div><p>a</p><ul><li>b</ul></div>")
    assert [(a.tag, b is page.children[1]) for a, b in pages.match_trees(seed, page)][1] == ("div", True)


def test_class_names_are_only_a_hint():
    story = "a long story " * 20
    for name in ("content has-sidebar", "post social", "category-social"):
        assert pages.extract_group([f'<div class="{name}"><p>{story}</p></div><div class="ad">buy</div>']) == [story.strip()]
        assert pages.extract_group([f'<div class="{name}"><article class="{name}">short</article></div><p>{story}</p>']) == ["short"]


def test_all_parts_of_the_article_are_kept():
    body = "body text " * 40
    assert pages.extract_group([f"<h1>Head</h1><p>Lead</p><div><p>{body}</p></div>"]) == [f"Head Lead {body.strip()}"]
    teaser = '<article><h2><a href="/x">Other story</a></h2>More</article>'
    assert pages.extract_group([f"<article>{body}</article><article>second part</article>{teaser}"]) == [f"{body.strip()} second part"]


def test_the_headline_in_an_articles_header_stays():
    page = "<header>The Site</header><article><header><h1>Head</h1></header><p>story</p><footer>tags</footer></article>"
    assert pages.extract_group([page]) == ["Head story"]
    assert pages.extract_group(["<header><h1>The Site</h1></header><div><h1>Head</h1><p>story</p></div>"]) == ["Head story"]


def test_reader_comments_are_never_text():
    """However long, in or outside the article, and also where each is an article of its own."""
    remark = "<p>" + "I disagree. " * 50 + "</p>"
    story = "<h1>Head</h1><p>short story</p>"
    for name in ("comments", "comment-list", "user-comments"):
        for page in (f'<article>{story}<div class="{name}">{remark}</div></article>', f'<div>{story}</div><section id="{name}">{remark}</section>'):
            assert pages.extract_group([page]) == ["Head short story"]
    assert pages.extract_group([f'<article>{story}</article><article class="comment">{remark}</article>']) == ["Head short story"]
    assert pages.extract_group([f"<article>{story}<section><article>{remark}</article></section></article>"]) == ["Head short story"]
    # An outer article without text of its own only wraps the article.
    assert pages.extract_group([f"<article><h2>News</h2><article>{story}</article></article>"]) == ["News Head short story"]


def test_notices_with_compound_names_are_dropped():
    assert pages.extract_group(['<div class="cookie-banner">We use cookies</div><div class="has-comments">' + "<p>story</p>" * 9 + "</div>"]) == [" ".join(["story"] * 9)]


def test_large_pages_form_smaller_groups(spark, monkeypatch):
    monkeypatch.setattr(pages, "GROUP_BYTES", 1000)
    table = spark.createDataFrame([(i, "http://a/x", f"<article>{i} {'word ' * 100}</article>") for i in range(9)], SCHEMA)
    found = {row.page_id: row.text for row in pages.extract_main_text(table).collect()}
    assert found == {i: f"{i} {'word ' * 100}".strip() for i in range(9)}
