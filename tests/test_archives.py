"""ZIP archives to clean records to typed flights, on archives built by the test."""

import io
import os
import zipfile
from tarmac.sources import archives as source
from tarmac.sources.archives import scan_zip_archives
from tarmac.sources.tables import parse_flights


def csv_row(values):
    out = []
    for v in values:
        out.append('"' + v.replace('"', '""') + '"' if any(c in v for c in ',"') or v.startswith(" ") else v)
    return ",".join(out) + ","


def test_damaged_members_are_reported(spark, scratch):
    """An archive made up for the test whose second half is overwritten."""
    path = os.path.join(scratch, "a.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("good.csv", "one\ntwo\n")
        z.writestr("bad.csv", "line\n" * 1000)
    data = bytearray(open(path, "rb").read())
    at = data.index(b"line\nline")
    data[at:at + 100] = b"x" * 100
    open(path, "wb").write(data)
    found = scan_zip_archives(spark, scratch).collect()
    assert [r.line for r in found if r.member_name == "good.csv"] == ["one", "two"]
    assert [r.member_name for r in found if r.error] == ["bad.csv"]


def test_folder_without_archives(spark, scratch):
    assert scan_zip_archives(spark, scratch).count() == 0
