"""Written corpora read back in file and line order keep their positions."""

from __future__ import annotations

import glob
import json
import os

from presswork.plans import exports
from presswork.sources import sinks


def test_master_lines_are_in_position_order(spark, sf01, tmp_dir):
    final = exports.finalize_corpus(spark, sf01, tmp_dir)
    back = sinks.read_jsonl_store(spark, f"{tmp_dir}/master-jsonl",
                                  f"{exports.ARTICLE_SCHEMA}, position bigint")
    positions = [r.position for r in back.orderBy(sinks.ORDER_COL).collect()]
    assert positions == list(range(1, final.count() + 1))


def test_compacted_category_files_are_in_position_order(spark, sf01, tmp_dir):
    exports.compact_categories(spark, sf01, tmp_dir)
    for kind in ("articles", "queue"):
        folders = glob.glob(f"{tmp_dir}/{kind}/snapshot-*/category=*")
        assert folders
        for folder in folders:
            positions = []
            for path in sorted(glob.glob(f"{folder}/part-*.json")):
                with open(path, encoding="utf-8") as fh:
                    positions += [json.loads(line)["position"] for line in fh]
            assert positions == list(range(1, len(positions) + 1)), os.path.basename(folder)
