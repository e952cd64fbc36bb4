"""Tests for writing, reading and auditing WARC files. All pages and corruption are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support import assert_same_rows, table
from tillhouse.llm.fixity import (
    ROOT_LEVEL,
    LEVEL_SPANS,
    audit_replicas,
    build_merkle_trees,
)
from tillhouse.llm.warc import read_warc, iter_records, write_warc

DATE = "2024-01-01T00:00:00Z"
PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int, content: bytes | None = None) -> bytes:
    content = content or make_random_text(record_id, 600).encode()
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(content)}\r\n"
        f"WARC-Block-Digest: sha1:{hashlib.sha1(content).hexdigest()}\r\n\r\n"
    )
    return header.encode() + content + b"\r\n\r\n"


def write_replicas(
    root: Path, replicas: dict[str, dict[str, list[bytes]]]
) -> dict[str, str]:
    for replica, files in replicas.items():
        (root / replica).mkdir()
        for name, records in files.items():
            (root / replica / name).write_bytes(b"".join(records))
    return {replica: str(root / replica) for replica in replicas}


def test_edge_case_pages_round_trip_through_warc(spark, folder):
    rows = [
        (1, None, None),
        (None, "http://a.example/\r\n", ""),
        (2, "", make_random_text(2, 300_000)),
    ]
    rows += [(3, "http://é.example/", "語\r\n\r\nWARC/1.1\r\n")] * 2
    rows += [
        (n, f"http://a.example/{n}", make_random_text(n, 200)) for n in range(4, 40)
    ]
    pages = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    archive_dir = f"{folder}/my archive"
    files = write_warc(pages, archive_dir, DATE, file_bytes=5000).collect()
    assert len(files) > 4 and sum(row.n_records for row in files) == len(rows)
    assert gzip.decompress(Path(archive_dir, files[0].file).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )
    assert_same_rows(
        read_warc(spark, archive_dir).selectExpr("url", "string(content)", "sound"),
        [
            (url and url.replace("\r\n", "%0D%0A"), html or "", True)
            for _, url, html in rows
        ],
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, archive_dir, DATE)


def test_empty_input_produces_no_files_or_findings(spark, folder):
    assert write_warc(table(spark, [], PAGES_SCHEMA), folder, DATE).collect() == []
    assert (
        audit_replicas(build_merkle_trees(spark, {"only": folder}), ["only"]).collect()
        == []
    )


@given(st.booleans(), st.integers(0, 10**6), st.integers(1, 255))
def test_reader_preserves_all_bytes_and_resumes_after_corruption(
    gzipped, position, xor_mask
):
    records = [make_warc_record(record_id, b"some content") for record_id in range(3)]
    records = [gzip.compress(record) if gzipped else record for record in records]
    corrupted = bytearray(b"".join(records))
    corrupted[len(records[0]) + position % len(records[1])] ^= xor_mask
    parsed = list(iter_records(io.BytesIO(corrupted), gzipped))
    assert b"".join(record.stored for record in parsed) == corrupted
    assert [(record.stored, record.sound) for record in (parsed[0], parsed[-1])] == [
        (records[0], True),
        (records[2], True),
    ]


def test_audit_locates_each_corruption_type(spark, tmp_path):
    plain = [make_warc_record(record_id) for record_id in range(100)]
    gzipped = [gzip.compress(record) for record in plain]
    files = dict.fromkeys(
        ["same.warc", "lost.warc", "rot.warc", "forged.warc", "gap.warc"], plain
    )
    files |= {"rot.warc.gz": gzipped, "cut.warc.gz": gzipped}
    corrupted_files = {
        "rot.warc": [*plain[:50], plain[50][:-9] + b"?" + plain[50][-8:], *plain[51:]],
        "forged.warc": [
            *plain[:7],
            make_warc_record(7, make_random_text(7, 600).upper().encode()),
            *plain[8:],
        ],
        "gap.warc": plain[:98] + plain[99:],
        "rot.warc.gz": [
            *gzipped[:60],
            gzipped[60][:99] + bytes(9) + gzipped[60][108:],
            *gzipped[61:],
        ],
        "cut.warc.gz": [*gzipped[:98], gzipped[98][:100]],
    }
    bad_replica = {
        name: records
        for name, records in (files | corrupted_files).items()
        if name != "lost.warc"
    }
    trees = build_merkle_trees(
        spark,
        write_replicas(tmp_path, {"bad": bad_replica, "good": files, "spare": files}),
    )
    findings = audit_replicas(trees, ["bad", "good", "spare"]).collect()

    def get_offset_and_id(records: list[bytes], index: int) -> tuple:
        return sum(map(len, records[:index])), f"<{index}>"

    failures = [row for row in findings if row.finding != "intact"]
    assert {(row.replica, row.repair_from) for row in failures} == {("bad", "good")}
    assert_same_rows(
        [(row.file, row.finding, row.offset, row.record_id) for row in failures],
        [
            ("lost.warc", "missing_file", 0, None),
            ("rot.warc", "corrupt", *get_offset_and_id(plain, 50)),
            ("forged.warc", "altered", *get_offset_and_id(plain, 7)),
            ("gap.warc", "missing", *get_offset_and_id(plain, 98)),
            ("gap.warc", "moved", get_offset_and_id(plain, 98)[0], "<99>"),
            ("rot.warc.gz", "corrupt", *get_offset_and_id(gzipped, 60)),
            ("cut.warc.gz", "corrupt", *get_offset_and_id(gzipped, 98)),
            ("cut.warc.gz", "missing", *get_offset_and_id(gzipped, 99)),
        ],
    )
    assert len(findings) - len(failures) == 3 + 2


def test_merkle_nodes_hash_children_and_audit_skips_matching_subtrees(spark, tmp_path):
    records = [make_warc_record(record_id) for record_id in range(100)]
    replicas = {"one": {"a.warc": records}, "other": {"a.warc": records[:-1]}}
    trees = build_merkle_trees(spark, write_replicas(tmp_path, replicas))
    nodes = sorted(
        trees.filter("replica = 'one'").collect(), key=lambda node: node.offset
    )
    for node in (row for row in nodes if row.level):
        lower_nodes = [row for row in nodes if row.level == node.level - 1]
        children = [
            row
            for row in lower_nodes
            if 0 <= row.offset - node.offset < LEVEL_SPANS[node.level - 1]
        ]
        serialized_children = b"".join(
            child.offset.to_bytes(8) + child.digest for child in children
        )
        assert (
            node.digest
            == hashlib.sha256(bytes([node.level]) + serialized_children).digest()
        )
    assert [node.length for node in nodes if node.level == ROOT_LEVEL] == [
        sum(map(len, records))
    ]

    without_first_leaves = trees.filter(
        f"level > 0 OR replica = 'one' OR offset >= {LEVEL_SPANS[0]}"
    )
    findings = audit_replicas(without_first_leaves, list(replicas)).select(
        "replica", "finding", "record_id"
    )
    assert_same_rows(findings, [("other", "missing", "<99>")])
