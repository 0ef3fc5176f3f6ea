"""Raw text folders: reading, empty files, odd file names, and the command line.

The files are made up for these tests."""

import json

from starloom import cli
from starloom.plans import files, selection
from starloom.sources.tables import list_text_files, read_text_lines


def write(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_file_sums_over_a_text_folder(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    write(folder / "a.csv", "1,10,x\n2,-3,y\n")
    write(folder / "b c+d%.csv", "1,5,x\n2,7,y")
    write(folder / "empty.csv", "")
    write(folder / "crlf.csv", "1,4,x\r\n2,6,y\r\n")
    write(folder / "tail.csv", "1,8,x\n\n")
    lines = read_text_lines(spark, str(folder))
    listed = list_text_files(spark, str(folder), "source_table")
    totals = {r.path.rsplit("/", 1)[1]: int(r.total) for r in files.file_totals(lines, listed).collect()}
    assert totals == {"a.csv": 7, "b c+d%.csv": 12, "empty.csv": 0, "crlf.csv": 10, "tail.csv": 8}
    report = {r.report.rsplit("/", 1)[1] for r in files.file_totals(lines, listed).collect()}
    assert "b c+d%.csv: sum of values 2d field = 12" in report


def test_command_line_jobs(spark, tmp_path):
    wide = tmp_path / "wide"
    wide.mkdir()
    row = ["0"] * 56
    row[0], row[2], row[54] = "433327840000001", "91", "0.175"
    write(wide / "obj.csv", ",".join(row) + "\n" + "objectId,header\n")
    out = cli.main(["catalog-selection", str(wide), str(tmp_path / "ids")])
    assert (out["n_id"], out["n_ra"], out["n_ue1"], out["n_rejected"]) == (1, 1, 1, 1)
    assert [r.value for r in spark.read.text(str(tmp_path / "ids")).collect()] == ["433327840000001"]
    assert spark.read.parquet(str(tmp_path / "ids_rejected")).count() == 1

    forced, objects = tmp_path / "forced", tmp_path / "objects"
    forced.mkdir()
    objects.mkdir()
    write(forced / "f.csv", "1;a;10.50\n2;a;7\n\n")
    write(objects / "o.csv", "1;10.0;-5.0\n")
    out = cli.main(["join-export", str(forced), str(objects), str(tmp_path / "joined")])
    assert (out["n_forced_lines"], out["n_object_lines"], out["n_joined"]) == (3, 1, 1)
    assert out["preview"] == ["1;10.50;10.0;-5.0"]
    json.dumps(out)

    sums = tmp_path / "sums_in"
    sums.mkdir()
    write(sums / "t.csv", "1,2,x\n")
    write(sums / "e.csv", "")
    out = cli.main(["file-sums", str(sums), str(tmp_path / "sums")])
    assert out["n_files"] == 2
    assert len(spark.read.text(str(tmp_path / "sums")).collect()) == 2


def test_selection_from_text_equals_selection_from_table(spark, sf0001, tmp_path):
    from starloom.sources.tables import read_lines

    table = read_lines(spark, sf0001, "object_wide")
    table.select("line").write.text(str(tmp_path / "wide"))
    from_text = selection.selection_counts(read_text_lines(spark, str(tmp_path / "wide"))).first()
    assert from_text == selection.selection_counts(table).first()
