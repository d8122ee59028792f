"""Parsing raw feed files, header checks, short records and CSV round trips.

All file bodies and records below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkfuse.plans.files import fuse_files
from linkfuse.plans.fusion import fuse_feeds
from linkfuse.sources.feed_files import header_check, ingest_files, short_records, tokenize_csv
from linkfuse.sources.feeds import (
    PLACES,
    SOCIAL,
    WEBSITE,
    current_csv,
    publish_csv,
    read_feed_csv,
    read_golden_csv,
    write_csv_folder,
)

W_HEADER = ";".join(WEBSITE.columns)

SOCIAL_BODY = (
    "name,domain,phone,description,categories\n"
    'Acme,acme.com,+1 555,"two\nlines, with comma",Bar|Cafe\n'
    "\n"
    'Quote Co,quote.com,"","He said \\"hi\\"",""\n'
    'Doubled,doubled.com, x ,"a ""b"", c",\n'
    "Short,short.com\n"
)
WEBSITE_BODY = f"{W_HEADER}\nacme.com;com;en;Acme Ltd;;ca;on;555;Acme;com;bars\n"
PLACES_BODY = "domain;name\nx.com;X\n"  # wrong separator for a map-listing file


def files(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "F", "social_1.csv", t, SOCIAL_BODY),
        (2, "W", "sites_1.csv", t, WEBSITE_BODY),
        (3, "G", "places_1.csv", t, PLACES_BODY),
    ]
    return spark.createDataFrame(rows, "file_id long, source string, file_name string, received_at timestamp, body string")


def test_tokenizer_handles_quotes_newlines_and_blank_lines():
    header, records = tokenize_csv(SOCIAL_BODY, ",")
    assert header == ["name", "domain", "phone", "description", "categories"]
    assert len(records) == 4
    assert records[0][3] == "two\nlines, with comma"
    assert records[1][3] == 'He said "hi"'
    assert records[2][2:4] == [" x ", 'a "b", c']
    assert records[3] == ["Short", "short.com"]


def test_ingest_binds_by_header_name(spark):
    rows = {r["domain"]: r for r in ingest_files(files(spark), "F").collect()}
    assert set(rows) == {"acme.com", "quote.com", "doubled.com", "short.com"}
    acme = rows["acme.com"]
    assert (acme["name"], acme["phone"], acme["categories"]) == ("Acme", "+1 555", "Bar|Cafe")
    assert acme["address"] is None and acme["file_id"] == 1
    assert rows["quote.com"]["phone"] is None and rows["quote.com"]["categories"] is None
    assert rows["doubled.com"]["phone"] == " x "
    assert rows["short.com"]["description"] is None
    w = ingest_files(files(spark), "W").collect()
    assert [(r["root_domain"], r["legal_name"], r["main_region"]) for r in w] == [("acme.com", "Acme Ltd", "on")]


def test_short_records_count_records_not_lines(spark):
    got = [tuple(r) for r in short_records(files(spark)).orderBy("file_id", "record_no").collect()]
    assert got == [(1, 4, 2, 5)]


def test_header_check(spark):
    got = {r["file_id"]: r for r in header_check(files(spark)).collect()}
    f = got[1]
    assert f["declared_found"] == 5 and f["extra_columns"] == [] and f["in_declared_order"] is False
    assert "address" in f["missing_columns"] and f["missing_columns"] == sorted(f["missing_columns"])
    assert got[2]["declared_found"] == 11 and got[2]["in_declared_order"] is True
    assert got[3]["declared_found"] == 0 and got[3]["extra_columns"] == ["domain;name"]


def test_fusion_from_files_equals_fusion_of_parsed_feeds(spark):
    parsed = [ingest_files(files(spark), c).drop("file_id") for c in ("F", "G", "W")]
    assert sorted(map(tuple, fuse_files(files(spark)).collect())) == sorted(map(tuple, fuse_feeds(*parsed).collect()))


def test_golden_csv_round_trip(spark, scratch):
    rows = [("a.com", " Cafe ", "", "on", "+1", 'Quote "Q", Co\nline', 40), ("b.com", "", "", "", "", "", 10)]
    df = spark.createDataFrame(rows, "domain string, category string, country string, region string, "
                                     "phone string, name string, score int")
    output = str(scratch / "golden")
    first = publish_csv(df, output)
    second = publish_csv(df, output)  # a rerun replaces the earlier output
    assert current_csv(spark, output) == second != first
    back = sorted(map(tuple, read_golden_csv(spark, current_csv(spark, output)).collect()))
    assert back == sorted(rows)
    path = str(scratch / "golden_plain")
    write_csv_folder(df, path)
    assert sorted(map(tuple, read_golden_csv(spark, path).collect())) == sorted(rows)


def test_feed_csv_binds_reordered_columns(spark, scratch):
    path = scratch / "sites"
    path.mkdir()
    cols = list(reversed(WEBSITE.columns))
    values = {c: f"v_{c}" for c in cols}
    values["root_domain"] = "a.com"
    (path / "part.csv").write_text(";".join(cols) + "\n" + ";".join(values[c] for c in cols) + "\n")
    row = read_feed_csv(spark, str(path), WEBSITE).first()
    assert row["root_domain"] == "a.com" and row["legal_name"] == "v_legal_name"
    assert read_feed_csv(spark, str(path), WEBSITE).columns == list(WEBSITE.columns)


def test_social_csv_reads_multiline_records(spark, scratch):
    path = scratch / "social"
    path.mkdir()
    header = ",".join(SOCIAL.columns)
    record = ",".join('"multi\nline"' if c == "description" else ("a.com" if c == "domain" else "") for c in SOCIAL.columns)
    (path / "part.csv").write_text(header + "\n" + record + "\n")
    rows = read_feed_csv(spark, str(path), SOCIAL).collect()
    assert len(rows) == 1 and rows[0]["description"] == "multi\nline" and rows[0]["name"] is None


def test_places_columns_in_declared_order(spark):
    df = ingest_files(files(spark), "G")
    assert df.columns == list(PLACES.columns) + ["file_id"]
    assert df.where(F.col("domain").isNotNull()).count() == 0


def test_whole_job_csv_to_csv(spark, scratch):
    from linkfuse.plans.fusion import run_fusion_job

    base = scratch / "job"
    for name in ("social", "places", "sites"):
        (base / name).mkdir(parents=True)
    social = {"domain": "a.com", "name": "Acme", "categories": "Bar|Cafe", "phone": "+1 555",
              "country_name": "canada", "region_name": "on", "description": "long\ntext"}
    places = {"domain": "a.com", "name": "Acme Ltd", "category": "cafe", "phone": "1555",
              "country_name": "Canada", "region_name": "ON"}
    sites = {"root_domain": "a.com", "legal_name": "", "site_name": "acme", "s_category": "bar",
             "phone": "555", "main_country": "ca", "main_region": "on"}

    def line(spec, values, sep):
        return sep.join(f'"{values[c]}"' if c in values else "" for c in spec.columns)

    (base / "social" / "part.csv").write_text(",".join(SOCIAL.columns) + "\n" + line(SOCIAL, social, ",") + "\n")
    (base / "places" / "part.csv").write_text(",".join(PLACES.columns) + "\n" + line(PLACES, places, ",") + "\n")
    (base / "sites" / "part.csv").write_text(";".join(WEBSITE.columns) + "\n" + line(WEBSITE, sites, ";") + "\n")
    out = str(base / "golden")
    published = run_fusion_job(
        spark, str(base / "social"), str(base / "places"), str(base / "sites"), out, input_format="csv"
    )
    rows = read_golden_csv(spark, published).collect()
    assert len(rows) == 1
    r = rows[0]
    # Three sources (30), names agree 3/3 (9), categories, phones and countries 3/2 (7 each).
    assert (r["domain"], r["name"], r["category"], r["phone"], r["score"]) == ("a.com", "Acme Ltd", "Bar", "+1 555", 60)


def test_original_options_reader(spark, scratch):
    from linkfuse.plans.files import ingest_files_original_options

    data_dir = scratch / "original"
    files(spark).write.parquet(str(data_dir / "feed_files.parquet"))
    got = ingest_files_original_options(spark, str(data_dir)).collect()
    assert {r["source"] for r in got} == {"F", "G", "W"}
    by_source = {}
    for r in got:
        by_source.setdefault(r["source"], []).append(r)
    records = {r["record"]["domain"]: r["record"] for r in by_source["F"]}
    # With backslash as the only escape, \" reads as a quote but a doubled
    # quote followed by a comma splits the field.
    assert records["quote.com"]["description"] == 'He said "hi"'
    assert records["doubled.com"]["description"] != 'a "b", c'
    assert records["acme.com"]["description"] == "two\nlines, with comma"
    w = by_source["W"][0]["record"]
    assert (w["root_domain"], w["legal_name"]) == ("acme.com", "Acme Ltd")


def test_tokenizer_keeps_long_fields_and_unquoted_signs():
    long = "x" * 1_000_000
    body = f'a,b,c\n"{long}",5\\" pipe,one\rtwo\n\n"say \\"hi\\", ""you""\n",""," pad "\r\n"C:\\dir",ab"c,\n""\nlast'
    header, records = tokenize_csv(body, ",")
    assert header == ["a", "b", "c"]
    assert records == [
        [long, '5\\" pipe', "one\rtwo"], ['say "hi", "you"\n', "", " pad "], ["C:\\dir", 'ab"c', ""], [""], ["last"],
    ]


def test_csv_folder_binds_every_file_by_its_header(spark, scratch):
    folder = scratch / "mixed-orders"
    folder.mkdir()
    names = list(WEBSITE.columns)
    for n, order in enumerate((names, names[::-1], [*names[3:], "unknown", *names[:3]])):
        row = ";".join(f"{c}-{n}" for c in order)
        (folder / f"part-{n}.csv").write_text(";".join(order) + f"\n{row}\n")
    rows = {tuple(r) for r in read_feed_csv(spark, str(folder), WEBSITE).collect()}
    assert rows == {tuple(f"{c}-{n}" for c in names) for n in range(3)}
    (folder / "part-3.csv").write_text("root_domain;tld\nx;y\n")
    with pytest.raises(ValueError, match="missing declared columns"):
        read_feed_csv(spark, str(folder), WEBSITE)


def test_csv_folders_with_any_name(spark, scratch):
    for name in ("my feed", "50%25 é+1", "a[b]{c}*"):
        folder = scratch / name / "in put"
        folder.mkdir(parents=True)
        columns = list(WEBSITE.columns)
        for i, order in enumerate((columns, columns[::-1])):
            lines = [";".join(order), ";".join(f"{c}{i}" for c in order)]
            (folder / f"part {i}+%20é.csv").write_text("\n".join(lines), encoding="utf-8")
        path = str(folder).replace("[", "\\[").replace("{", "\\{").replace("*", "\\*")
        rows = read_feed_csv(spark, path, WEBSITE).collect()
        assert sorted(map(tuple, rows)) == [tuple(f"{c}{i}" for c in columns) for i in (0, 1)], name
