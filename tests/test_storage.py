"""Round trips through text feeds, stored versions and the search stream."""

from __future__ import annotations

import os
import shutil
import tempfile

import golden
from compare import diff
from tradelake.plans import warehouse
from tradelake.sources import feeds


def test_text_feed_binds_by_name_and_decodes_cp1252(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "services.csv")
    header = ["Note", "Value"] + [c for c in feeds.RAW_COLUMNS if c != "Value"]
    # Made-up row: a padded code, a quoted name with a comma, and a cp1252
    # accent and curly apostrophe.
    values = {c: c.lower() for c in feeds.RAW_COLUMNS}
    values.update({"ReporterCode": "007", "Reporter": "Café d’Or, the", "Value": " 57 ", "Unit": ""})
    line = ["a note", values["Value"]] + [values[c] for c in header[2:]]
    with open(path, "wb") as out:
        out.write((",".join(header) + "\n").encode("cp1252"))
        out.write((",".join(f'"{v}"' if "," in v else v for v in line) + "\n").encode("cp1252"))
    df = feeds.scan_text_feed(spark, path, multiline=False, encoding="cp1252")
    assert df.columns == list(feeds.RAW_COLUMNS)
    row = df.first()
    assert row["ReporterCode"] == "007"
    assert row["Reporter"] == "Café d’Or, the"
    assert row["Value"] == " 57 "
    assert row["Unit"] is None
    assert row["IndicatorCode"] == "indicatorcode"


def written_by(folder):
    """Numbers of the tasks that wrote the files below a folder."""
    return {name.split("-")[1] for _, _, names in os.walk(folder) for name in names if name.startswith("part-")}
