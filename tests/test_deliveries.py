"""Tests for parsing and validating delivered files. The malformed files are synthetic."""

import csv
import io
import random
from datetime import date

from tests.factories import make_delivery, feed
from tests.support import sorted_rows, utc
from wardlight.functions.csv_text import normalize_name
from wardlight.model.geography import build_census_geography
from wardlight.plans import deliveries

HEADER = "Facility ID,Measure ID,Measure Name,Score,Start Date,End Date"


def _inspect_deliveries(spark, *delivery_rows):
    return deliveries.inspect_files(feed(spark, *delivery_rows))


def test_scan_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    delivery_rows = []
    expected = []
    for file_id in range(60):
        records = [
            ["".join(rng.choices('ab ,"\r\n\\é', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(rng.randrange(1, 8))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n", "\r\n\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            records
        )
        delivery_rows.append(make_delivery(file_id, buffer.getvalue()))
        for record_no, cells in enumerate(records[1:], start=1):
            expected.append(
                (file_id, record_no, "ok", [cell or None for cell in cells])
            )
    assert (
        sorted_rows(
            deliveries.scan_records(
                _inspect_deliveries(spark, *delivery_rows, *delivery_rows)
            )
        )
        == expected
    )


def test_scan_pads_short_records_and_quarantines_overlong_records(spark):
    files = _inspect_deliveries(
        spark, make_delivery(1, '\N{BYTE ORDER MARK}\n"a",b\n1\n\n \n1,2,\n5" pipe,N/A')
    )
    assert sorted_rows(
        deliveries.scan_records(files), "record_no", "status", "cells"
    ) == [
        (1, "short", ["1", None]),
        (2, "short", [" ", None]),
        (3, "long", None),
        (4, "ok", ['5" pipe', "N/A"]),
    ]
    assert sorted_rows(deliveries.overlong_records(files), "record_no", "record") == [
        (3, "1,2,")
    ]


def test_large_cells_and_malformed_quoting_do_not_affect_other_files(spark):
    large_cell = 'x""\n,' * 60000
    files = _inspect_deliveries(
        spark,
        make_delivery(1, f'a\n"{large_cell}"\n'),
        make_delivery(2, 'a,b\n"open,1\n2,"x"y"\n"'),
    )
    scanned = sorted_rows(deliveries.scan_records(files))
    assert [row for row in scanned if row[0] == 1] == [
        (1, 1, "ok", [large_cell.replace('""', '"')])
    ]


def test_header_normalisation_matches_schema_name_normalisation(spark):
    headers = ["City/Town", "Score (%)", " SCORE", "Dirección", "", "#"]
    cells = sorted_rows(
        deliveries.explode_header_cells(
            _inspect_deliveries(spark, make_delivery(1, ",".join(headers)))
        )
    )
    expected = ["city_town", "score", "score", "direcci_n", "", ""]
    assert (
        [row[3] for row in cells]
        == expected
        == [normalize_name(header) for header in headers]
    )
    assert [row[4] for row in cells] == [False, True, True, False, True, True]


def test_each_file_gets_first_matching_status(spark):
    files = _inspect_deliveries(
        spark,
        make_delivery(1, None),
        make_delivery(2, "\r\n\n"),
        make_delivery(3, "Score,score\n1,2"),
        make_delivery(4, "Facility ID,Facility Name\n1,A\n2,B", "hospital_general"),
        make_delivery(5, HEADER.replace("End Date", "Sample")),
        make_delivery(6, HEADER, "imaging"),
    )
    statuses = sorted_rows(deliveries.get_file_statuses(files))
    assert [(row[2], len(row[3]), row[4]) for row in statuses] == [
        ("empty", 6, 0),
        ("empty", 6, 0),
        ("ambiguous", 5, 1),
        ("failed", 1, 2),
        ("skipped", 1, 0),
        ("accepted", 0, 0),
    ]
    refused_df = deliveries.build_release(
        files, build_census_geography(spark)
    ).refused_files
    assert sorted_rows(refused_df, "delivery_id", "status")[-1] == (6, "unknown_source")


def test_typed_rows_are_independent_of_file_layout(spark):
    standard_csv = f"{HEADER}\nH1,M1,Wait,12%,1/2/2023,2023-03-31"
    variant_csv = (
        '"MEASURE END DATE",linear mean value,Measure,provider_id,HCAHPS Measure ID,'
        "HCAHPS Answer Percent,measure start date\r\n"
        '03/31/2023,99,"Wait"," H1",M1,12,01/02/2023\r\n'
    )
    parsed_df = deliveries.parse_measure_rows(
        _inspect_deliveries(
            spark, make_delivery(1, standard_csv), make_delivery(2, variant_csv)
        )
    ).rows
    typed_rows = sorted_rows(
        parsed_df,
        "facility_id",
        "measure_id",
        "measure_name",
        "score",
        "end_date",
        "date_key",
    )
    assert typed_rows == [("H1", "M1", "Wait", 12, date(2023, 3, 31), 20230102)] * 2


def test_hospital_records_are_flagged_without_being_dropped(spark):
    content = (
        "State,Hospital Name,Provider ID\n tx,A,1\nPR,B,2\nTX,C,1\nTX\nTX,D,4,extra"
    )
    files = _inspect_deliveries(spark, make_delivery(1, content, "hospital_general"))
    flagged_df = deliveries.parse_hospital_rows(
        files, build_census_geography(spark)
    ).flagged()
    assert sorted_rows(flagged_df, "record_no", "valid") == [
        (1, True),
        (2, False),
        (3, True),
        (4, False),
    ]


def test_schema_drift_compares_normalised_headers_in_arrival_order(spark):
    files = _inspect_deliveries(
        spark,
        make_delivery(9, "a,b", received_at=utc(2025, 1, 1)),
        make_delivery(3, "B,A,a", received_at=utc(2025, 1, 2)),
        make_delivery(4, "", received_at=utc(2025, 1, 3)),
        make_delivery(1, "z,c,a,c", received_at=utc(2025, 1, 4)),
        make_delivery(2, "q", "readmissions"),
    )
    assert sorted_rows(deliveries.detect_schema_drift(files)) == [
        (1, "timely_care", 3, ["c", "z"], ["b"])
    ]
