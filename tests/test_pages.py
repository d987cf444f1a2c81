"""Page extraction on hand-written pages (made up for these tests), odd markup included."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions.html import read_elements
from vitrine.operators import page_elements, pages

LIST_PAGE = """<html><body><ul class="menu"><li><a href="/tin-tuc">news</a></li></ul>
<div class="item-card"><a href="/dien-thoai-iphone-1.html">a</a></div>
<div class="item-card"><a href="https://shop.example/dien-thoai-iphone-1.html?ref=x">b</a></div>
<div class="item-card"><a href="javascript:void(0)">c</a></div>
<div class="item-card"><a href="">d</a></div>
<div class="item-card"><a href="/bo-loc-samsung">e</a></div>
<div class="item-card"><a href="dien-thoai-oppo-2.html">f</a></div>
<script>var s = '<div class="item-card"><a href="/dien-thoai-fake.html">x</a></div>';</script>
"""

PRODUCT_TABLE = """<html><head><script>var cfg={tpl:'<p>x</p>'};</script></head><body>
<div class="product-title"><h1>  iPhone 1 &amp; Co<br>Đỏ </h1></div>
<div class="price-box"><p class="price-now">22.990.000đ</p></div>
<table class="spec-table"><tr class="spec-row"><td>Hệ điều hành:</td><td>iOS<br>27</td></tr>
<tr class="spec-row"><td colspan="2">Xem thêm</td></tr>
<tr class="spec-row"><td>Chip xử lý</td><td>A1</td><tr class="spec-row"><td>Camera sau</td><td>48MP
"""

PRODUCT_LIST = """<h1 class="name-title">Galaxy</h1><div class="price-area"><span class="price">1₫</span></div>
<ul class="spec-list"><li><p>Thẻ SIM</p><div>2 SIM</div></li><li><p>Ghi chú</p></li>
<li><p>RAM</p><div>8 GB</div></li></ul>"""


def page_row(spark, html, **selectors):
    """One page's elements and texts, with each list of selectors as a column of steps."""
    elements, texts = read_elements(html, "https://shop.example/a/b")
    row = spark.createDataFrame([(elements, texts)], f"elements {page_elements.ELEMENTS_TYPE}, texts array<string>")
    return row.withColumns({name: F.transform(F.array(*map(F.lit, found)), page_elements.selector_steps)
                            for name, found in selectors.items()})


def test_selectors_and_text(spark):
    elements, texts = F.col("elements"), F.col("texts")
    row = page_row(spark, PRODUCT_TABLE, name=[".product-title h1"], price=[".missing", ".price-box .price-now"],
                   specs=["table.spec-table tr.spec-row"]).select(
        page_elements.first_text(elements, texts, F.col("name")),
        page_elements.first_text(elements, texts, F.col("price")),
        page_elements.spec_pairs(elements, texts, F.col("specs"))).first()
    assert row[0] == "iPhone 1 & Co\nĐỏ" and row[1] == "22.990.000đ"
    assert [tuple(p) for p in row[2]] == [(1, "Hệ điều hành:", "iOS\n27"), (3, "Chip xử lý", "A1"),
                                         (4, "Camera sau", "48MP")]
    row = page_row(spark, PRODUCT_LIST, specs=["ul.spec-list li"]).select(
        page_elements.spec_pairs(elements, texts, F.col("specs"))).first()
    assert [tuple(p) for p in row[0]] == [(1, "Thẻ SIM", "2 SIM"), (3, "RAM", "8 GB")]


NESTED = """<div id="a" class="box big"><p>1<span class="x">2</p><section><div class="box"><p>3</p></div><p>4</section>
</div><p class="big box x">5<script>no</script></p></i><ul><li>6<li>7<ul><li>8</ul></ul><br/><P>9"""


def test_each_kind_of_selector(spark):
    wanted = {"p": ["12", "3", "4", "5", "9"], "div p": ["12", "3", "4"], "div > p": ["12", "3"], "#a>p": ["12"],
              ".box.big": ["1234", "5"], "div .box p": ["3"], "section p": ["3", "4"], "p.x.box": ["5"],
              "ul > li > ul li": ["8"], "* > .x": ["2"], "ul li": ["6", "78", "8"], "b": [], "P": ["12", "3", "4", "5", "9"]}
    row = page_row(spark, NESTED, **{f"s{i}": [s] for i, s in enumerate(wanted)})
    found = row.select(*[F.transform(page_elements.first_match(F.col("elements"), F.col(f"s{i}")),
                                     lambda e: page_elements.text_of(F.col("texts"), e)) for i in range(len(wanted))])
    texts = [[t.replace("\n", "") for t in column] for column in found.first()]
    assert dict(zip(wanted, texts)) == wanted


def test_selectors_that_cannot_be_read_are_reported(spark):
    _, rules, _, _ = _pages(spark)
    assert pages.unsupported_selectors(rules).collect() == []
    odd = rules.limit(1).withColumns({"rule_kind": F.lit("selector"), "rule_values": F.array(
        *map(F.lit, ["a:hover", "a > b", "a + b", "[href]", "", ".x", "a > > b", "div.x#y p"]))})
    assert [r["selector"] for r in pages.unsupported_selectors(odd).collect()] == [
        "a:hover", "a + b", "[href]", "", "a > > b"]


def _tables(spark):
    sites = spark.createDataFrame([
        (1, "Shop", 1, "https://shop.example/dien-thoai", None),
        (2, "Other", 1, "https://other.example/dtdd", r"^https?://other\.example/dtdd/[a-z0-9-]+"),
        (3, "Closed", 0, "https://closed.example/x", None),
    ], "site_id bigint, site_name string, is_active int, list_page_url string, "
       "link_validation_pattern string")
    selectors = spark.createDataFrame([
        (1, "links", '[".product-card a", ".item-card > a"]', 1),
        (1, "name", '[".product-title h1", "h1"]', 1),
        (1, "price", '[".price-old"]', 1),
        (1, "price", '[".price-box .price-now"]', 2),
        (1, "spec_rows", '["table.spec-table tr.spec-row"]', 1),
        (1, "spec_rows", '["broken', 5),
        (2, "name", '["h1.name-title"]', 1),
        (2, "price", '[".price-area .price"]', 1),
        (2, "spec_rows", '["ul.spec-list li"]', 1),
    ], "site_id bigint, selector_key string, selector_values string, priority int")
    fields = spark.createDataFrame([
        (1, "chip", '["chip"]', None, 2),
        (1, "ip_rating", '["kháng nước"]', r"\bip\d{2}\b", 3),
        (1, "os", '["hệ điều hành"]', None, 1),
        (1, "camera_back", '["camera sau"]', None, 4),
        (2, "sim", "[thẻ sim]", None, 1),
        (2, "ram", '["ram"]', None, 2),
    ], "site_id bigint, field_name string, mapping_keywords string, regex_pattern string, priority int")
    t = dt.datetime(2025, 5, 1)
    fetched = spark.createDataFrame([
        (1, 1, "https://shop.example/dien-thoai?page=2", t, 200, LIST_PAGE),
        (2, 1, "https://shop.example/dien-thoai-iphone-1.html", t, 200, PRODUCT_TABLE),
        (3, 2, "https://other.example/dtdd/galaxy", t, 200, PRODUCT_LIST),
        (4, 2, "https://other.example/dtdd/gone", t, 404, None),
        (5, 3, "https://closed.example/x/y", t, 200, PRODUCT_LIST),
    ], "page_id bigint, site_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string")
    return fetched, sites, selectors, fields


def _pages(spark):
    fetched, sites, selectors, fields = _tables(spark)
    rules = pages.site_rules(sites, selectors, fields)
    profiles = pages.site_profiles(rules)
    extracted = pages.extract_pages(pages.classify_pages(fetched, sites, profiles))
    return sites, rules, profiles, extracted


def test_pages_of_one_file_are_parsed_by_many_tasks(spark):
    fetched, *rules = _tables(spark)
    sites, profiles = rules[0], pages.site_profiles(pages.site_rules(*rules))
    # One partition is what a row group of a Parquet file is read as.
    many = spark.range(100, 200).withColumnRenamed("id", "page_id").join(
        fetched.filter("page_id = 2").drop("page_id")).select(fetched.columns).coalesce(1)
    extracted = pages.extract_pages(pages.classify_pages(many, sites, profiles))
    sizes = [r["count"] for r in extracted.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 and len(sizes) >= 4 and max(sizes) <= 50


def test_site_rules_skip_bad_json_and_inactive_sites(spark):
    _, rules, _, _ = _pages(spark)
    got = {(r["site_id"], r["rule_kind"], r["rule_key"]): r["rule_values"] for r in rules.collect()}
    assert got[(1, "selector", "price")] == [".price-box .price-now"]
    assert got[(1, "selector", "spec_rows")] == ["table.spec-table tr.spec-row"]
    assert got[(2, "field", "sim")] == []
    assert not any(k[0] == 3 for k in got)


def test_links_filter_and_dedup(spark):
    _, _, _, extracted = _pages(spark)
    links = pages.page_links(extracted)
    got = [(r["pos"], r["url"]) for r in links.orderBy("pos").collect()]
    assert got == [
        (1, "https://shop.example/dien-thoai-iphone-1.html"),
        (2, "https://shop.example/dien-thoai-iphone-1.html?ref=x"),
        (3, "https://shop.example/bo-loc-samsung"),
        (4, "https://shop.example/dien-thoai-oppo-2.html"),
    ]
    kept = pages.product_link_filter(links)
    assert [r["pos"] for r in kept.orderBy("pos").collect()] == [1, 2, 4]
    deduped = pages.link_dedup(kept)
    assert sorted((r["url"], r["pos"]) for r in deduped.collect()) == [
        ("https://shop.example/dien-thoai-iphone-1.html", 1),
        ("https://shop.example/dien-thoai-oppo-2.html", 2)]
    assert pages.links_per_source_limit(deduped, 1).count() == 1
    assert pages.links_per_source_limit(deduped, 0).count() == 2


def test_fields_pairs_mapping_and_pivot(spark):
    sites, _, profiles, extracted = _pages(spark)
    fields = {r["page_id"]: (r["source"], r["product_name"], r["price"])
              for r in pages.page_fields(extracted).collect()}
    assert fields == {2: ("Shop", "iPhone 1 & Co\nĐỏ", "22.990.000đ"), 3: ("Other", "Galaxy", "1₫")}
    pairs = pages.spec_pairs(extracted, with_site=True)
    mapped = {(r["page_id"], r["pos"]): r["field"]
              for r in pages.spec_label_mapping(pairs, profiles).collect()}
    assert mapped == {(2, 1): "os", (2, 3): "chip", (2, 4): "camera_back", (3, 3): "ram"}
    wide = {r["page_id"]: r for r in pages.spec_pivot(
        pages.spec_label_mapping(pairs, profiles), pages.page_fields(extracted)).collect()}
    assert wide[2]["os"] == "iOS\n27" and wide[3]["ram"] == "8 GB" and wide[3]["sim"] is None
    unmapped = {(r["site_id"], r["label"]): r["pairs"]
                for r in pages.unmapped_spec_labels(pairs, profiles).collect()}
    assert unmapped == {(2, "Thẻ SIM"): 1}
    open_map = {r["page_id"]: r["specs"] for r in pages.spec_open_map(
        pages.spec_pairs(extracted)).collect()}
    assert open_map[2]["Hệ điều hành"] == "iOS 27"
    yields = {r["source"]: (r["attempted"], r["succeeded"], r["failed"])
              for r in pages.extraction_yield(extracted, sites).collect()}
    assert yields == {"Shop": (1, 1, 0), "Other": (2, 1, 1)}


def test_rule_order_wins_over_label_position(spark):
    _, _, profiles, _ = _pages(spark)
    pairs = spark.createDataFrame([(9, 1, 1, "Camera sau (chip ISP)", "x")],
                                  "page_id bigint, site_id bigint, pos int, label string, value string")
    got = pages.spec_label_mapping(pairs, profiles).select("field").first()[0]
    assert got == "chip"
    assert pages.spec_label_mapping(
        pairs.withColumn("label", F.lit("Chuẩn IP68")), profiles).first()["field"] == "ip_rating"
