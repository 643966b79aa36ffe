"""Loads of many small files: the work is spread over tasks whose number follows the cores, not the files."""

from __future__ import annotations

import gzip
import json
import uuid

import pytest

from feedlake.sources.readers import damaged_lines, read_files, read_json_multiline

BUNDLE = {"type": "bundle", "id": "bundle--1", "objects": [{"id": "indicator--1", "confidence": 5}]}


def tasks_of_stages(spark, work) -> list[int]:
    """The number of tasks of each stage that ``work`` runs."""
    sc, group = spark.sparkContext, uuid.uuid4().hex
    sc.setJobGroup(group, "tasks of stages")
    try:
        work()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return [tracker.getStageInfo(s).numTasks for s in stages]


@pytest.fixture()
def documents(tmp_path) -> list[str]:
    paths = [tmp_path / f"{i}.stix" for i in range(80)]
    for path in paths:
        path.write_text(json.dumps(BUNDLE, indent=2))
    return [str(p) for p in paths]


def test_schema_of_many_documents_is_inferred_by_several_tasks(spark, documents):
    assert min(tasks_of_stages(spark, lambda: read_json_multiline(spark, documents))) > 1


def test_files_are_looked_up_in_a_few_tasks_for_each_core(spark, documents):
    most = 4 * spark.sparkContext.defaultParallelism
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    assert max(tasks_of_stages(spark, lambda: read_files(spark, documents, "stix", multiline=True))) <= most
    assert max(tasks_of_stages(spark, lambda: damaged_lines(spark, documents))) <= most
    assert spark.conf.get(setting) == before


def test_schema_of_documents_is_that_of_sparks_own_inference(spark, tmp_path):
    """Compressed, empty, damaged and differently encoded documents, all made up for the test."""
    text = json.dumps({**BUNDLE, "name": "Zoë"}, ensure_ascii=False)
    contents = {
        "plain.stix": text.encode(),
        "packed.stix.gz": gzip.compress(json.dumps({"packed": 1.5}).encode()),
        "wide.stix": json.dumps({"wide": True}).encode("utf-16-le"),
        "marked.stix": b"\xef\xbb\xbf" + json.dumps({"marked": [1]}).encode(),
        "list.stix": b'[{"listed": 1}, {"listed": "x"}]',
        "empty.stix": b"",
    }
    for damaged in (False, True):
        if damaged:
            contents["damaged.stix"] = b'{"id": '
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        paths = sorted(str(tmp_path / name) for name in contents)
        for drop_empty in (False, True):
            own = spark.read.options(multiLine=True, dropFieldIfAllNull=drop_empty).json(paths)
            read = read_json_multiline(spark, paths, drop_empty=drop_empty)
            assert read.schema == own.schema
            assert sorted(map(str, read.collect())) == sorted(map(str, own.collect()))
