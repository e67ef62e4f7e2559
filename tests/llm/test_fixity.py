"""Test that the fixity audit reports exactly the injected corruption. All data is synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import collect_sorted, sort_null_safe, prose
from waybill.llm import warc
from waybill.llm.fixity import (
    MerkleTreeShape,
    audit_replicas,
    find_mismatched_ranges,
    build_merkle_trees,
)

TREE_SHAPE = MerkleTreeShape(range_bytes=2048, fanout=4, ranges_per_split=3)


def make_url(page_id: int) -> str:
    return f"https://example.org/{page_id}"


def make_warc_record(
    page_id: int, body: bytes | None = None, packed: bool = True
) -> bytes:
    body = prose(page_id, 100).encode() if body is None else body
    header = f"WARC/1.1\r\nWARC-Target-URI: {make_url(page_id)}\r\nContent-Length: {len(body)}\r\n\r\n"
    record = header.encode() + body + b"\r\n\r\n"
    return gzip.compress(record, mtime=0) if packed else record


def flip_byte(content: bytes, index: int) -> bytes:
    return content[:index] + bytes([content[index] ^ 0xFF]) + content[index:][1:]


def offsets(records: list[bytes]) -> list[int]:
    return [0, *itertools.accumulate(map(len, records))]


def write_replicas(folder: Path, **replicas: dict[str, list[bytes]]) -> dict[str, str]:
    for replica, archives in replicas.items():
        (folder / replica).mkdir(parents=True)
        for name, records in archives.items():
            (folder / replica / name).parent.mkdir(exist_ok=True)
            (folder / replica / name).write_bytes(b"".join(records))
    return {replica: str(folder / replica) for replica in replicas}


def scan_records(content: bytes, split_bytes: int) -> list[warc.WarcRecord]:
    starts = range(0, len(content), split_bytes)
    stream = io.BytesIO(content)
    return [
        record
        for start in starts
        for record in warc.iter_hashed_records(stream, start, start + split_bytes)
    ]


@pytest.mark.parametrize("packed", [True, False])
@pytest.mark.parametrize("split", [97, 10**6])
def test_finds_records_across_split_and_block_boundaries(monkeypatch, packed, split):
    monkeypatch.setattr(warc, "_BLOCK_BYTES", 211)
    bodies = [
        None,
        b"",
        prose(1, 3000).encode(),
        b"\x1f\x8b\x08 and WARC/1.0\r\n",
        None,
    ]
    records = [
        make_warc_record(page_id, body, packed) for page_id, body in enumerate(bodies)
    ]
    assert scan_records(b"".join(records), split) == [
        (offset, len(content), hashlib.sha256(content).digest(), make_url(page_id))
        for page_id, (offset, content) in enumerate(zip(offsets(records), records))
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                make_warc_record(1),
                make_warc_record(2, packed=False),
                make_warc_record(3)[:25],
            ]
        )
        | st.binary()
    )
)
def test_every_byte_of_any_file_is_hashed_exactly_once(parts):
    content, end = b"".join(parts), 0
    for record in scan_records(content, 300):
        assert record.offset == end
        end += record.length
        assert record.digest == hashlib.sha256(content[record.offset : end]).digest()
    assert end == len(content)


def test_locates_each_corruption_type_in_minority_replica(spark, tmp_path):
    gzip_records = [make_warc_record(n) for n in range(40)]
    plain_records = [make_warc_record(n, packed=False) for n in range(9)]
    gzip_offsets = offsets(gzip_records)
    duplicate_records = [make_warc_record(0)] * 3
    names = ("flip", "cut", "grown", "gap", "sub 100%/sound")
    intact_archives = {f"{name}.warc.gz": gzip_records for name in names}
    intact_archives |= {
        "plain.warc": plain_records,
        "lost.warc.gz": duplicate_records,
        "emptied.warc.gz": duplicate_records[:1],
    }
    corrupt_archives = intact_archives | {
        "flip.warc.gz": [
            *gzip_records[:17],
            flip_byte(gzip_records[17], -20),
            *gzip_records[18:],
        ],
        "cut.warc.gz": [*gzip_records[:38], gzip_records[38][:200]],
        "grown.warc.gz": [*gzip_records, make_warc_record(99)],
        "gap.warc.gz": [*gzip_records[:37], *gzip_records[38:]],
        "plain.warc": [
            *plain_records[:4],
            flip_byte(plain_records[4], 0),
            *plain_records[5:],
        ],
        "emptied.warc.gz": [],
        "notes.txt": [b"no archive"],
    }
    del corrupt_archives["lost.warc.gz"]
    audit_df = audit_replicas(
        spark,
        write_replicas(
            tmp_path / "a b",
            bad=corrupt_archives,
            one=intact_archives,
            two=intact_archives,
        ),
        TREE_SHAPE,
    )

    actual = collect_sorted(
        audit_df, "replica", "archive", "status", "offset", "target_uri", "root"
    )
    assert sort_null_safe(
        row[1:5] for row in actual if row[0] == "bad"
    ) == sort_null_safe(
        [
            ("flip.warc.gz", "altered", gzip_offsets[17], make_url(17)),
            ("cut.warc.gz", "altered", gzip_offsets[38], make_url(38)),
            ("cut.warc.gz", "missing", gzip_offsets[39], make_url(39)),
            ("grown.warc.gz", "unexpected", gzip_offsets[40], make_url(99)),
            ("gap.warc.gz", "missing", gzip_offsets[37], make_url(37)),
            ("gap.warc.gz", "shifted", gzip_offsets[38], make_url(38)),
            ("gap.warc.gz", "shifted", gzip_offsets[39], make_url(39)),
            ("plain.warc", "altered", offsets(plain_records)[3], make_url(3)),
            ("plain.warc", "missing", offsets(plain_records)[4], make_url(4)),
            *(
                ("lost.warc.gz", "missing", offset, make_url(0))
                for offset in offsets(duplicate_records)[:3]
            ),
            ("emptied.warc.gz", "missing", 0, make_url(0)),
            ("sub 100%/sound.warc.gz", "intact", None, None),
        ]
    )
    assert [row[2] for row in actual if row[0] != "bad"] == ["intact"] * 2 * len(
        intact_archives
    )
    roots = {row[:2]: row[5] for row in actual}
    assert all(
        (roots["bad", name] == roots["one", name]) == ("sound" in name)
        for name in intact_archives
    )


def test_traverses_only_corrupt_subtree_and_first_replica_wins_ties(spark, tmp_path):
    intact_records = [make_warc_record(page_id) for page_id in range(100)]
    corrupt_records = [
        *intact_records[:60],
        flip_byte(intact_records[60], 100),
        *intact_records[61:],
    ]
    replicas = write_replicas(
        tmp_path,
        first={"a.warc.gz": intact_records},
        second={"a.warc.gz": corrupt_records},
    )
    levels = build_merkle_trees(spark, replicas, TREE_SHAPE)
    mismatched_nodes = collect_sorted(
        find_mismatched_ranges(levels, 2, TREE_SHAPE), "node"
    )
    assert (
        len(levels) > 2
        and mismatched_nodes
        == [(offsets(intact_records)[60] // TREE_SHAPE.range_bytes,)] * 2
    )
    actual = collect_sorted(
        audit_replicas(spark, replicas), "replica", "status", "votes"
    )
    assert actual == [("first", "intact", None), ("second", "altered", 1)]


def test_hadoop_only_filesystem_produces_same_merkle_roots(spark, tmp_path):
    replicas = write_replicas(
        tmp_path, direct={"a.warc.gz": [make_warc_record(n) for n in range(40)]}
    )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.archives.link./copy", Path(replicas["direct"]).as_uri()
    )
    audit_df = audit_replicas(
        spark, replicas | {"mounted": "viewfs://archives/copy"}, TREE_SHAPE
    )
    first_row, second_row = collect_sorted(audit_df, "status", "root")
    assert first_row == second_row and first_row[0] == "intact"


def test_empty_replicas_return_no_rows(spark, tmp_path):
    assert audit_replicas(spark, write_replicas(tmp_path, one={}, two={})).isEmpty()
