"""Test dump ingestion. All dumps are synthetic, and some are deliberately malformed."""

import gzip
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from starsift.jobs import ingest
from starsift.queries import loading
from starsift.sources.dumps import DumpFormat
from starsift.sources.filesystem import convert_to_arrow_scheme
from starsift.sources.staging import STAGED_DUMP_FORMAT, write_text_dumps
from starsift.sources.tables import read_table
from tests import naive
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    SAMPLE_REVIEWS,
    Review,
    malformed_records,
    dump,
    make_df,
    random_reviews,
)


def write_gzip_dump(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(text.encode("latin-1")))


def test_staged_dumps_parse_across_split_boundaries(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "257")
    texts = malformed_records()
    write_text_dumps(
        make_df(
            spark,
            [("d", text) for text in texts],
            "dump_name STRING, block_text STRING",
        ),
        f"{tmp_path}/d",
    )
    expected = [review for text in texts for review in naive.parse_dump(text)]
    assert_same_rows(
        ingest.read_dump(session, f"{tmp_path}/d", dump_format=STAGED_DUMP_FORMAT),
        expected,
    )
    assert_same_rows(
        ingest.read_dump(session, f"{tmp_path}/d", dump_format=DumpFormat("\n")),
        expected,
    )


@pytest.mark.parametrize(
    ("split_bytes", "line_end"),
    [(61, "\n"), (211, "\n"), (997, "\n"), (173, "\r\n"), (173, "\r")],
)
def test_dumps_with_irregular_separators_parse_across_split_boundaries(
    spark, tmp_path, split_bytes, line_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.maxPartitionNum", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    reviews = random_reviews(0, 120, 50, 20)
    text = "".join(dump([review]) + "\n" * (i % 6) for i, review in enumerate(reviews))
    (tmp_path / "dump.txt").write_text(
        text.rstrip(), encoding="utf-8", newline=line_end
    )
    assert_same_rows(ingest.read_dump(session, str(tmp_path)), reviews)


def test_non_utf8_text_dumps_preserve_distinct_ids(spark, tmp_path):
    reviews = [
        Review("zoé1", "p", 1.0),
        Review("zoè1", "p", 2.0),
        Review("Ã©", "p", 3.0),
    ]
    (tmp_path / "dump.txt").write_text(
        dump(reviews), encoding="latin-1", newline="\r\n"
    )
    assert_same_rows(
        ingest.read_dump(
            spark, str(tmp_path), dump_format=DumpFormat(encoding="ISO-8859-1")
        ),
        reviews,
    )
    assert_same_rows(
        ingest.read_dump(spark, str(tmp_path)), [*reviews[:2], Review("é", "p", 3.0)]
    )


def test_hadoop_schemes_are_converted_to_arrow_or_rejected():
    assert convert_to_arrow_scheme("s3a://bucket/folder") == "s3://bucket/folder"
    with pytest.raises(ValueError, match="wasb://"):
        convert_to_arrow_scheme("wasb://container/folder")


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_compressed_records_may_span_batches_but_not_files(spark, tmp_path, line_end):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    reviews = [*SAMPLE_REVIEWS, Review("zoé\u0085x", "ÿ", 1.0)]
    for name in "ab":
        write_gzip_dump(
            tmp_path / f"{name}.gz", dump(reviews).rstrip().replace("\n", line_end)
        )
    assert_same_rows(
        ingest.ingest_compressed_dumps(session, str(tmp_path), f"{tmp_path}/table"),
        reviews * 2,
    )


def test_reads_directory_with_text_and_compressed_dumps(spark, tmp_path):
    reviews = [*SAMPLE_REVIEWS, Review("zoé", "ÿ", 1.0)]
    write_gzip_dump(tmp_path / "a.gz", dump(reviews))
    (tmp_path / "b.txt").write_text(dump(reviews), encoding="utf-8", newline="\r\n")
    assert_same_rows(
        ingest.read_dump(spark, str(tmp_path), dump_format=DumpFormat("\r\n")),
        reviews * 2,
    )


def test_reuses_committed_table_and_ignores_partial_write(spark, tmp_path):
    dump_dir = tmp_path / "dumps"
    table_dir = tmp_path / "table"
    uncommitted_writer = make_df(spark, SAMPLE_REVIEWS[:1]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{table_dir}/0000000000-snapshot-stopped")
    write_gzip_dump(dump_dir / "a.gz", dump(SAMPLE_REVIEWS))
    assert_same_rows(
        ingest.ingest_compressed_dumps(spark, str(dump_dir), str(table_dir)),
        SAMPLE_REVIEWS,
    )
    write_gzip_dump(dump_dir / "b.gz", dump(SAMPLE_REVIEWS))
    assert_same_rows(
        ingest.ingest_compressed_dumps(spark, str(dump_dir), str(table_dir)),
        SAMPLE_REVIEWS,
    )


@pytest.mark.parametrize(
    "kept", [slice(-40), slice(5, None)], ids=["truncated", "headless"]
)
def test_corrupt_gzip_file_fails_the_job(spark, tmp_path, kept):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    (tmp_path / "a.gz").write_bytes(gzip.compress(dump(SAMPLE_REVIEWS).encode())[kept])
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        ingest.ingest_compressed_dumps(session, str(tmp_path), f"{tmp_path}/table")
    assert ingest.get_review_table(spark, f"{tmp_path}/table").version == -1


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_compressed_deliveries_match_reference_parser(
    spark, request, data, monkeypatch
):
    monkeypatch.setattr(ingest, "DELIVERIES_PER_WRITE", 2)
    data_dir = request.getfixturevalue(data)
    deliveries = sorted(
        collect_rows(read_table(spark, data_dir, "dump_files")),
        key=lambda row: (row[2], row[0]),
    )
    all_reviews = [
        review
        for *_, content in deliveries
        for review in naive.parse_compressed_dump(content)
    ]
    assert_same_rows(loading.ingest_compressed_dump(spark, data_dir), all_reviews)

    latest_by_name = {
        name: (file_id, naive.parse_compressed_dump(content))
        for file_id, name, _, content in deliveries
    }
    expected = [
        (name, file_id, *review)
        for name, (file_id, reviews) in latest_by_name.items()
        for review in reviews
    ]
    assert_same_rows(loading.reload_redelivered_dumps(spark, data_dir), expected)


def test_loader_handles_out_of_order_redeliveries_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    dump_dir = tmp_path / "dumps"
    loader = ingest.DeliveryLoader(spark, str(dump_dir), f"{tmp_path}/tables")
    delivery_rows = []

    def add_delivery(file_id, name, day):
        delivery_rows.append((file_id, name, datetime(2014, 1, day)))
        return make_df(spark, delivery_rows, loader.ledger.schema)

    write_gzip_dump(dump_dir / "1.gz", dump(SAMPLE_REVIEWS))
    loader.load(add_delivery(1, "a", 5))

    # Deliveries that are already loaded or superseded must not be read.
    for file_id in (1, 2):
        (dump_dir / f"{file_id}.gz").write_bytes(b"unreadable")
    loader.load(add_delivery(2, "a", 4))

    write_gzip_dump(dump_dir / "3.gz", dump(SAMPLE_REVIEWS[:2]))
    deliveries = add_delivery(3, "b", 1)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(loader.ledger, "append", None)
        loader.load(deliveries)
    loader.load(deliveries)
    dump_b_rows = [("b", 3, *review) for review in SAMPLE_REVIEWS[:2]]
    assert_same_rows(
        loader.reviews.read(),
        [("a", 1, *review) for review in SAMPLE_REVIEWS] + dump_b_rows,
    )

    write_gzip_dump(dump_dir / "4.gz", "")
    loader.load(add_delivery(4, "a", 5))
    assert_same_rows(loader.reviews.read(), dump_b_rows)


def test_append_dump_is_idempotent(spark, tmp_path):
    existing = random_reviews(0, 30, 5, 5)
    most_helpful = Review("new", "p0", 2.0, helpfulness=80)
    incoming = [
        existing[0]._replace(score=1.5),
        most_helpful,
        most_helpful,
        most_helpful._replace(score=5.0, helpfulness=10),
    ]
    (tmp_path / "dump.txt").write_text(dump(incoming))
    table = ingest.get_append_table(spark, f"{tmp_path}/table")
    table.replace(make_df(spark, existing).selectExpr("*", "'stored' AS origin"))
    for _ in range(2):
        ingest.append_dump(table, f"{tmp_path}/dump.txt")
        assert_same_rows(
            table.read(),
            [(*review, "stored") for review in existing] + [(*most_helpful, "dump")],
        )
