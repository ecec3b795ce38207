"""Test that license variants are detected and modified licenses are not. Names are fictional."""

import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from linkloom.llm.license_catalogue import ALL_RIGHTS_RESERVED
from linkloom.llm.queries import license_findings
from tests.llm.support import read_table_rows
from tests.support import explain_plan

MIT, BSD = (
    (files("linkloom.llm") / "license_texts" / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)

# Location of the full texts of the longer licenses on Debian-based systems.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_detects_licenses_with_broadcast_join_and_no_python_udfs(spark, medium_archive):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    result = license_findings(spark, medium_archive)
    assert "BroadcastHashJoin" in explain_plan(result) and "Python" not in explain_plan(
        result
    )
    licenses_by_doc = {row.doc_id: row.licenses for row in result.collect()}
    for document in read_table_rows(medium_archive, "documents"):
        lines = {
            re.sub(r"\W", "", line.lower()) for line in document["text"].split("\n")
        }
        expected = (
            license_id
            for text, license_id in notices.items()
            if re.sub(r"\W", "", text.lower()) in lines
        )
        assert licenses_by_doc[document["doc_id"]] == ",".join(sorted(expected))
