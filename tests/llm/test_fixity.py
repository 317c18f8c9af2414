"""Fixity checks on synthetic pages with deliberately corrupted replicas."""

import gzip
import random
import shutil
from datetime import datetime, timezone
from functools import partial
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import fixity
from encore.llm.fixity import MerkleTrees, audit_replica, find_suspect_records
from encore.llm.warc import write_warc
from encore.storage.locations import Location
from tests.llm.support import create_df, generate_text, generate_words
from tests.support import in_order, rows_of, count_scanned_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
CAPTURED_AT = datetime(2020, 2, 2, tzinfo=timezone.utc)
ROWS = [
    *((n, f"https://example.org/{n}", generate_text(800, n)) for n in range(900)),
    (None, None, None),
    *[(1000, "https://example.org/é x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n")]
    * 2,
    (1001, "", generate_text(100_000, 1)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = Location(spark, tmp_path_factory.mktemp("archive")) / "web pages"
    pages = (
        create_df(spark, PAGE_SCHEMA, ROWS).coalesce(1).withColumn("offset", F.lit("x"))
    )
    index = sorted(
        write_warc(
            pages, folder / "warc", CAPTURED_AT, max_file_bytes=1 << 20
        ).collect()
    )
    return (
        Path(folder / "warc"),
        index,
        MerkleTrees.build(folder / "warc", folder / "trees"),
    )


def build_replica_trees(archive, folder, corrupt_fn):
    shutil.copytree(archive[0], folder / "warc")
    corrupt_fn(Path(folder / "warc"))
    return MerkleTrees.build(folder / "warc", folder / "trees")


def splice_file(path: Path, start: int, end: int, content: bytes):
    original = path.read_bytes()
    path.write_bytes(original[:start] + content + original[end:])


def test_every_page_can_be_read_back_from_its_offset(archive):
    root, index, trees = archive
    bodies = []
    for file, offset, length, page_id in index:
        record = gzip.decompress((root / file).read_bytes()[offset : offset + length])
        header, _, body = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type:") == 1
        )
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
        bodies.append((page_id, body[:-4].decode()))
    assert in_order(bodies) == in_order(
        (page_id, html or "") for page_id, _, html in ROWS
    )
    extents = rows_of(trees.levels[0], "file", "offset", "length")
    assert extents == in_order(row[:3] for row in index)


def test_single_corrupt_record_limits_audit_to_its_subtree(archive, folder):
    _, index, trusted = archive
    file, offset, length, _ = index[200]
    pos = offset + length // 2
    replica = build_replica_trees(
        archive, folder, lambda root: splice_file(root / file, pos, pos + 2, b"??")
    )
    assert trusted.roots.subtract(replica.roots).count() == 1
    assert 0 < find_suspect_records(trusted, replica)[0].count() < len(index) / 10
    assert rows_of(
        audit_replica(trusted, replica), "file", "offset", "length", "status", "url"
    ) == [(file, offset, length, "corrupt", "https://example.org/200")]


def test_audit_locates_each_corruption_type(archive, folder):
    _, index, trusted = archive
    files = sorted({row.file for row in index})
    first, second, third = (
        [row for row in index if row.file == name] for name in files[:3]
    )
    altered = first[3]
    removed = first[50]
    truncated = second[-2]

    def corrupt_replica(root):
        splice_file(
            root / files[0], removed.offset, removed.offset + removed.length, b""
        )
        splice_file(root / files[0], altered.offset + 4, altered.offset + 8, b"time")
        splice_file(root / files[1], truncated.offset + 20, 1 << 30, b"")
        (root / files[2]).write_bytes(b"")
        (root / "stray.warc.gz").write_bytes(b"junk" * 5000)

    findings = audit_replica(
        trusted, build_replica_trees(archive, folder, corrupt_replica)
    )
    assert rows_of(findings, "file", "offset", "status") == in_order(
        [
            (*altered[:2], "altered"),
            (*truncated[:2], "corrupt"),
            *((*row[:2], "missing") for row in (removed, second[-1], *third)),
            *((*row[:2], "moved") for row in first[51:]),
            ("stray.warc.gz", 0, "unexpected"),
        ]
    )


def make_warc_record(record_id, url="https://example.org/") -> bytes:
    body = generate_text(20 + record_id % 7, record_id)
    fields = f"WARC-Record-ID: <{record_id}>\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(body)}"
    return f"WARC/1.0\r\n{fields}\r\n\r\n{body}\r\n\r\n".encode()


def test_findings_match_record_by_record_comparison(folder):
    rng, archives = random.Random(0), ({}, {})
    long_url = "https://example.org/" + "".join(generate_words(9000, 1))
    for i in range(40):
        encode, suffix = [
            (bytes, "warc"),
            (partial(gzip.compress, mtime=0), "warc.gz"),
        ][i % 2]
        original = [
            encode(make_warc_record(0, long_url)),
            *(encode(make_warc_record(n)) for n in range(1, 9)),
        ]
        shuffled = rng.sample(
            [*original, encode(make_warc_record(99))], rng.randint(1, 10)
        )
        changed = [original, original[::-1], shuffled][min(i // 2, 2)]
        archives[0][f"{i}.{suffix}"], archives[1][f"{i}.{suffix}"] = original, changed

    def build_trees(side):
        Path(folder / str(side)).mkdir(parents=True)
        for name, records in archives[side].items():
            Path(folder / f"{side}/{name}").write_bytes(b"".join(records))
        return MerkleTrees.build(folder / str(side), folder / f"trees-{side}")

    def diff_records(name):
        before, after = (
            dict(zip(files[name], accumulate(map(len, files[name]), initial=0)))
            for files in archives
        )
        unmatched_offsets = {
            offset for record, offset in after.items() if record not in before
        }
        for record, offset in before.items():
            if record not in after:
                yield name, offset, (
                    "altered" if offset in unmatched_offsets else "missing"
                ), None
                unmatched_offsets.discard(offset)
            elif after[record] != offset:
                yield name, offset, "moved", after[record]
        yield from ((name, offset, "unexpected", None) for offset in unmatched_offsets)

    trusted, replica = build_trees(0), build_trees(1)
    findings = audit_replica(trusted, replica)
    expected = in_order(row for name in archives[0] for row in diff_records(name))
    assert rows_of(findings, "file", "offset", "status", "moved_to") == expected
    mismatched_files = rows_of(trusted.roots.subtract(replica.roots), "file")
    assert len(mismatched_files) == 38 and set(rows_of(findings, "file")) == set(
        mismatched_files
    )
    assert set(rows_of(findings.filter("record_id = '<0>'"), "url")) == {(long_url,)}


def test_supports_archives_on_hadoop_only_filesystems(spark, archive, tmp_path, folder):
    mount_key = "fs.viewfs.mounttable.archives.link./shelf"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    remote = Location(spark, "viewfs://archives/shelf/warc")
    pages = create_df(spark, PAGE_SCHEMA, ROWS).coalesce(1)
    index = write_warc(pages, remote, CAPTURED_AT, max_file_bytes=1 << 20)
    assert sorted(index.collect()) == archive[1]
    assert rows_of(MerkleTrees.build(remote, folder).roots) == rows_of(archive[2].roots)
    large_page_df = create_df(spark, PAGE_SCHEMA, [(1, None, "x" * (1 << 24))])
    file = write_warc(large_page_df, remote / "huge", CAPTURED_AT).first().file
    assert (
        gzip.decompress((tmp_path / "warc/huge" / file).read_bytes()).count(b"x")
        > 1 << 24
    )


def test_identical_archives_have_no_findings(spark, archive, folder):
    assert audit_replica(archive[2], archive[2]).count() == 0
    assert (
        write_warc(
            create_df(spark, PAGE_SCHEMA, []), folder / "warc", CAPTURED_AT
        ).count()
        == 0
    )
    empty_trees = MerkleTrees.build(folder / "warc", folder / "trees")
    assert audit_replica(empty_trees, MerkleTrees.load(folder / "trees")).count() == 0


def test_tree_traversal_scans_few_nodes_of_intact_files(
    spark, folder, configure, monkeypatch
):
    def build_trees(name, digest_expr):
        # Synthetic records: 100 files with 1,000 records each.
        records = spark.range(100_000, numPartitions=20).selectExpr(
            "string(100 + id div 1000) AS file",
            "id % 1000 * 4096 AS offset",
            f"{digest_expr} AS digest",
        )
        monkeypatch.setattr(fixity, "scan_warc", lambda _: records)
        return MerkleTrees.build(folder, folder / name)

    trusted = build_trees("trusted", "hex(id)")
    replica = build_trees("replica", "IF(id = 54321, '', hex(id))")
    configure({"spark.sql.adaptive.enabled": "false"})
    _, filtered_df = find_suspect_records(trusted, replica)
    monkeypatch.setattr(fixity, "MAX_NAMED_FILES", 0)
    _, joined_df = find_suspect_records(trusted, replica)
    assert (
        count_scanned_rows(filtered_df)
        < 10_000
        < 100_000
        < count_scanned_rows(joined_df)
    )
    assert rows_of(filtered_df) == rows_of(joined_df) and (
        "154",
        321 * 4096,
        "",
    ) in rows_of(filtered_df)
