"""Tests for XML discovery, parsing and validation on synthetic files, many malformed by design."""

import pytest
from pyspark.errors import PySparkException
from adresar.sources.dump_files import list_files, list_routed_files, unpack_archive
from adresar.sources.dump_records import (
    format_attributes,
    group_children_by_tag,
    limit_records_per_file,
    read_records,
    scan_files,
)
from adresar.sources.location import Location
from tests.brute import dump
from tests.made_up import make_dump_file_row, make_row
from tests.support import assert_same_rows


def make_rooms_xml(count, tag="ROOM", inside=""):
    return "".join(
        f'<{tag} ID="{n}" NUMBER=" №{n} &gt;/>">{inside}</{tag}>' for n in range(count)
    )


XML_DOCUMENTS = {
    "plain": f'\ufeff<?xml version="1.0" encoding="utf-8"?><A>{make_rooms_xml(30)}</A>\n',
    "prefixed": f'<r:A xmlns:r="urn:r">{make_rooms_xml(30, "r:ROOM")}<ROOM r:ID="1" xmlns="urn:x"/></r:A>',
    "children": f"""<A>{make_rooms_xml(20, inside="<NOTE A='1'/>")}<ROOM/><ROOMS ID="1"/></A>""",
    "nested": f"<A>{make_rooms_xml(6, inside=make_rooms_xml(4))}</A>",
    "wrapped": f"<A><G>{make_rooms_xml(10)}</G><G xmlns:r='urn:r'>{make_rooms_xml(10, 'r:ROOM')}</G></A>",
    "deep": f"<A><H><X A='>'/></H><Г B='>' xmlns='urn:x'>{make_rooms_xml(10)}</Г><Г>{make_rooms_xml(10)}</Г></A>",
    "late": f"<!--{make_rooms_xml(9)}--><A><ROOM/>{'<B/>' * 99}<G>{make_rooms_xml(10)}</G><G>{make_rooms_xml(10)}</G></A>",
    "scope_left": f"<A><G xmlns:r='urn:r'>{make_rooms_xml(10)}</G><G>{make_rooms_xml(9)}{make_rooms_xml(9, 'r:ROOM')}</G></A>",
    "broken_prolog": f"<A>{'<B/>' * 99}&<G>{make_rooms_xml(20)}</G></A>",
    "wrapped_later": f"<A>{make_rooms_xml(10)}<G xmlns:r='urn:r'>{make_rooms_xml(10, 'r:ROOM')}</G></A>",
    "comment": "<A>{0}<!--{0}-->{0}<![CDATA[{0}]]></A><!--{0}-->".format(
        make_rooms_xml(9)
    ),
    "entity": f'<!DOCTYPE A [<!ENTITY e "7">]><A>{make_rooms_xml(20)}<ROOM\nID="&e;&#10;\t"/></A>',
    "root_record": '<ROOM ID="1">' + "<NOTE/>" * 50 + "</ROOM>",
    "no_records": "<A>" + "<B/>" * 99 + "</A>",
    "cut_in_a_record": f"<A>{make_rooms_xml(30)}"[:-20],
    "cut_between_records": f"<A>{make_rooms_xml(30)}",
    "two_roots": f"<A>{make_rooms_xml(15)}</A><A>{make_rooms_xml(15)}</A>",
    "records_after_root": f"<A>{make_rooms_xml(15)}</A>{make_rooms_xml(15)}</A>",
    "unclosed_record": f'<A>{make_rooms_xml(15)}<ROOM ID="1">{make_rooms_xml(15)}</A>',
    "attribute_twice": f'<A>{make_rooms_xml(15)}<ROOM ID="1" ID="2"/>{make_rooms_xml(15)}</A>',
    "bare_ampersand": f'<A>{make_rooms_xml(15)}<ROOM ID="&"/>{make_rooms_xml(15)}</A>',
    "unbound_prefix": f"<A>{make_rooms_xml(15)}{make_rooms_xml(15, 'r:ROOM')}</A>",
    "unknown_encoding": f'<?xml version="1.0" encoding="none"?><A>{make_rooms_xml(15)}</A>',
    "empty": "",
}


@pytest.fixture(scope="module")
def archive():
    return [
        make_dump_file_row(f"d/{name}/AS_ROOMS_1.XML", text)
        for name, text in XML_DOCUMENTS.items()
    ]


@pytest.fixture(scope="module")
def files(spark, archive, tmp_path_factory):
    extract_dir = Location(spark, tmp_path_factory.mktemp("xml"))
    unpack_archive(spark.createDataFrame(archive), extract_dir)
    return list_routed_files(spark, [f"{extract_dir.uri}/d"])


@pytest.mark.parametrize("piece_bytes", [31, 97, 301, None])
def test_split_size_does_not_affect_records_or_order(files, archive, piece_bytes):
    scanned_df = limit_records_per_file(scan_files(files, piece_bytes), -1)
    tables = {"dump_files": archive}
    malformed_rows = [
        f | {"record_no": 0, "fields": ""}
        for f in dump.routed(tables)
        if dump.is_malformed(f)
    ]
    assert len(malformed_rows) == 12
    actual_df = scanned_df.select(
        "file_path", "record_no", format_attributes("fields").alias("fields")
    )
    assert_same_rows(actual_df, [*dump.xml_records(tables), *malformed_rows])


@pytest.mark.parametrize(
    "frame",
    [
        "<A>{}</A>",
        "<A><B xmlns='urn:b'><C>{}</C></B></A>",
        f"<!--{' ' * 200_000}--><A>{{}}</A>",
    ],
    ids=["flat", "wrapped", "long_prolog"],
)
def test_large_single_line_file_is_split_across_tasks(spark, tmp_path, frame):
    content = make_rooms_xml(90_000, inside='<N A="1"/>')
    (tmp_path / "AS_ROOMS_1.XML").write_text(frame.format(content), "utf-8")
    records_df = read_records(
        list_routed_files(spark, [str(tmp_path)]), piece_bytes=1_500_000
    )
    count_exprs = (
        "count(DISTINCT piece)",
        "count(DISTINCT fields.id_)",
        "sum(size(children))",
    )
    assert tuple(records_df.selectExpr(*count_exprs).first()) == (4, 90_000, 90_000)


def test_limit_caps_records_but_validates_entire_file(files):
    counts = dict(
        scan_files(files, limit=3).groupBy("file_path").max("piece_record_no").collect()
    )
    assert max(counts.values()) == 3 and counts["d/cut_in_a_record/AS_ROOMS_1.XML"] == 0


def test_excluded_child_tags_are_filtered_out(files):
    children_df = group_children_by_tag(read_records(files), exclude_tags=["NOTE"])
    assert {child.child_tag for child in children_df.collect()} == {"ROOM"}


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive = spark.createDataFrame([make_dump_file_row("d/../../AS_ROOMS_1.XML", "")])
    with pytest.raises(PySparkException, match="leaves its delivery folder"):
        unpack_archive(archive, Location(spark, tmp_path / "tree"))


def test_duplicate_delivery_folder_names_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="different names"):
        list_files(spark, [f"{tmp_path}/a/full", f"{tmp_path}/b/full"])
