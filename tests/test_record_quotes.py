"""Records of loose files with stray, doubled and multi-line quotes, commas and semicolons, against Python's csv module. All lines are made up."""

from __future__ import annotations

import csv
import random
from datetime import datetime

import pytest

from ledgerflow.sources.records import file_records


def files() -> dict[int, tuple[str, list[str]]]:
    """Lines of made-up files by id, each with its delimiter."""
    draw = random.Random(11)
    fields = [
        "a", "5\" pipe", "x\"", "", '"q"', '"a, b"', '"c; d"', '"say ""hi"""', '"two\nlines"', '"three, ""x"";\n\nlines"', '"q"tail"', '""',
    ]
    # The other delimiter is plain text, also where a quote follows it.
    texts = {",": ['see memo;"old ref', 'x;"y";z', ";"], ";": ['see memo,"old ref', 'x,"y",z', ","]}
    return {
        i: (d, "\n".join(d.join(draw.choice(fields + texts[d]) for _ in range(6)) for _ in range(40)).split("\n"))
        for i in range(16)
        for d in [",;"[i % 2]]
    }


@pytest.mark.parametrize("block_size", [1, 3, 4096])
def test_records_equal_those_of_the_csv_module(spark, block_size):
    made = files()
    at = datetime(2024, 1, 1)
    rows = [("loose", i, "f.csv", at, n, line, False) for i, (_, lines) in made.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "source string, source_id long, member string, received_at timestamp_ntz, line_no int, text string, trailing boolean")
    found = file_records(lines, block_size).orderBy("source_id", "record_no").collect()
    for i, (delimiter, physical) in made.items():
        text = "".join(physical)
        assert (text.count(",") > text.count(";")) == (delimiter == ",")
        reader = csv.reader((line + "\n" for line in physical), delimiter=delimiter)
        ends = [reader.line_num for _ in reader]
        expected = ["\n".join(physical[a:b]) for a, b in zip([0, *ends], ends)]
        assert [r["text"] for r in found if r["source_id"] == i] == expected
