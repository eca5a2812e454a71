"""Small test tables covering edge cases: malformed values, duplicates, ties, skewed keys and extreme numbers.

All accounts, remarks and corrupted values are synthetic.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from arrears.schema import (
    BILL_COLUMNS,
    FEATURE_TYPES,
    FEATURES,
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
    RAW_COLUMNS,
    RAW_LABEL,
)

FILES_PER_TABLE = 3

_RAW_STATUS_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
_LONG_QUOTED_TEXT = 'see "note"' * 300
_INVALID_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "inf",
    "1,250",
    "１２",
    "1d",
    "0x1p3",
    "1e999",
    "\t5",
    "1_000",
    ".",
    _LONG_QUOTED_TEXT,
]
_NONSTANDARD_NUMBERS = [
    " 12",
    "+12 ",
    "0012",
    "12.00",
    "1.2e+01",
    ".5",
    "7.",
    "-0",
    "1E3",
]
_ARROW_TYPES = {"double": pa.float64(), "int": pa.int32(), "boolean": pa.bool_()}
_START_TIME = datetime(2024, 3, 1, 23, 30, tzinfo=UTC)


def make_raw_account(rng: random.Random, account_id: int, idle: bool = False) -> dict:
    """Generate a raw account with all fields populated. Idle accounts differ only in id and label."""
    is_delinquent = rng.random() < 0.25
    account = {
        "id": account_id,
        "limit_bal": str(rng.choice([50_000, 50_000, 20_000, 120_000, 300_000])),
        "sex": rng.randint(1, 2),
        "education": rng.randint(1, 3),
        "marriage": rng.randint(1, 3),
        "age": str(rng.randint(21, 70)),
        **{
            name: rng.choice([0, 1, 2, 3] if is_delinquent else [-2, -1, 0, 0])
            for name in _RAW_STATUS_COLUMNS
        },
        **{name: str(round(rng.lognormvariate(9, 1.3) - 900)) for name in BILL_COLUMNS},
        **{
            name: str(rng.choice([0, 15_000, round(rng.lognormvariate(8, 1.2), 2)]))
            for name in PAYMENT_COLUMNS
        },
        RAW_LABEL: int(rng.random() < (0.7 if is_delinquent and not idle else 0.15)),
    }
    if idle:
        account.update(
            dict.fromkeys(BILL_COLUMNS + PAYMENT_COLUMNS, "0"),
            **dict.fromkeys(_RAW_STATUS_COLUMNS, -2),
        )
        account.update(limit_bal="50000", age="30", sex=2, education=2, marriage=2)
    return account


def encode_raw_account(account: dict) -> dict:
    """Encode a fully populated raw account as its 42 features."""
    features = {name: float(account[name]) for name in NUMERIC_COLUMNS}
    for month, name in enumerate(_RAW_STATUS_COLUMNS, start=1):
        status = account[name]
        features[f"pay_{month}_no_consumption"] = status == -2
        features[f"pay_{month}_paid_duly"] = status == -1
        features[f"pay_{month}_delay"] = max(status, 0)
    features["avg_bill"] = sum(features[name] for name in BILL_COLUMNS) / 6
    one_hot_codes = [
        ("sex", 2),
        ("sex", 1),
        *(("education", code) for code in (1, 3, 4, 2)),
    ]
    one_hot_codes += [("marriage", code) for code in (3, 1, 2)]
    return features | {
        name: account[column] == code
        for name, (column, code) in zip(FEATURES[-9:], one_hot_codes)
    }


def csv_line(cells) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


def write_edge_case_tables(output_dir: Path, models_dir: str) -> str:
    """Write each test table, and the saved models from ``models_dir``, as multiple Parquet part files."""
    rng = random.Random(7)
    tables = {
        "card_accounts": _make_card_accounts(rng),
        "export_lines": _make_export_lines(rng),
        "upload_lines": _make_upload_lines(rng),
        "feature_splits": _make_feature_splits(rng),
        "model_scores": _make_model_scores(rng),
        "model_runs": _make_model_runs(),
        "customer": _make_customers(rng),
    }
    for name in ("saved_projection", "saved_bayes", "saved_trees"):
        tables[name] = pq.read_table(f"{models_dir}/{name}.parquet")
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        shuffled_indices = rng.sample(range(len(table)), len(table))
        for part in range(FILES_PER_TABLE):
            part_indices = pa.array(shuffled_indices[part::FILES_PER_TABLE], pa.int64())
            pq.write_table(
                table.take(part_indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def _corrupt_account(rng: random.Random, account: dict, as_text: bool = False) -> dict:
    """Randomly set at most one field to a missing, invalid or nonstandard value. Mutates and returns the account."""
    draw = rng.random()
    if draw < 0.15:
        account[rng.choice(NUMERIC_COLUMNS)] = rng.choice(
            [*_INVALID_NUMBERS, None] + ([] if as_text else ["5\n"])
        )
    elif draw < 0.3:
        account[rng.choice(NUMERIC_COLUMNS)] = rng.choice(_NONSTANDARD_NUMBERS)
    elif draw < 0.45:
        codes = [None, 0, 5, -7, 40] + (
            ["2.0", " 1 ", "1.5", "3000000000", "one"] if as_text else []
        )
        account[
            rng.choice(["sex", "education", "marriage", RAW_LABEL, "pay_0", "pay_4"])
        ] = rng.choice(codes)
    elif draw < 0.52 and as_text:
        account["id"] = rng.choice(
            ["", "  ", " 7 ", "007", "ID", "id", 'Zoë, "the" \\first']
        )
    return account


def _make_card_accounts(rng: random.Random) -> pa.Table:
    rows = [
        _corrupt_account(rng, make_raw_account(rng, i * i - 20, idle=i % 3 == 0))
        for i in range(400)
    ]
    types = {
        name: pa.string() if name in NUMERIC_COLUMNS else pa.int32()
        for name in RAW_COLUMNS
    } | {"id": pa.int64()}
    return pa.Table.from_pylist(rows, pa.schema(types))


def _corrupt_line(rng: random.Random, line: str, header: str) -> str:
    return (
        rng.choice(["", "   ", header, line + ",1", line.rpartition(",")[0]])
        if rng.random() < 0.1
        else line
    )


def _make_export_lines(rng: random.Random) -> pa.Table:
    header = csv_line(name.upper() for name in RAW_COLUMNS)
    rows = []
    file_specs = [("b.csv", 0, 90), ("B.csv", 0, 30), ("é, 2.csv", 0, 30)]
    file_specs += [("old.csv", -900, 40), ("new.csv", 9, 30), ("z.csv", 3, 0)]
    for name, day_offset, num_rows in file_specs:
        accounts = [
            _corrupt_account(
                rng, make_raw_account(rng, rng.randint(1, 80)), as_text=True
            )
            for _ in range(num_rows)
        ]
        banner = csv_line(make_raw_account(rng, 999).values())
        lines = [
            banner,
            header,
            *(
                _corrupt_line(rng, csv_line(account.values()), header)
                for account in accounts
            ),
        ]
        for line_no, text in enumerate(lines, start=1):
            rows.append(
                dict(
                    file_name=name,
                    line_no=line_no,
                    exported_at=_START_TIME + timedelta(day_offset),
                    line_text=text,
                )
            )
    return pa.Table.from_pylist(rows)


def _make_upload_lines(rng: random.Random) -> pa.Table:
    layouts = [
        (RAW_COLUMNS, 90),
        (RAW_COLUMNS[:-1], 15),
        ([*rng.sample(RAW_COLUMNS, 25), "remark"], 25),
        ([*RAW_COLUMNS, "pay_1"], 15),
        ([name for name in [*RAW_COLUMNS, "pay_1"] if name != "pay_0"], 15),
        ([*RAW_COLUMNS, "age"], 15),
        (RAW_COLUMNS[1:], 3),
        ([name for name in RAW_COLUMNS if name not in ("pay_0", "age")], 1),
        ([";".join(RAW_COLUMNS)], 3),
        (["id", *FEATURES, RAW_LABEL], 50),
        ([*rng.sample(FEATURES, 30), "remark"], 25),
    ]
    rows = []
    for upload_id, (columns, num_rows) in enumerate(layouts):
        header = csv_line(
            rng.choice([name, name.upper(), f" {name.replace('_', ' ')} "])
            for name in columns
        )
        for line_no in range(2, num_rows + 2):
            text = _corrupt_line(
                rng,
                csv_line(_make_upload_cells(rng, columns, idle=line_no % 3 == 0)),
                header,
            )
            uploaded_at = _START_TIME + timedelta(hours=8 * upload_id)
            row = dict(upload_id=upload_id, line_no=line_no, uploaded_at=uploaded_at)
            row.update(header_line=header, line_text=text)
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return pa.Table.from_pylist(rows)


def _make_upload_cells(rng: random.Random, columns, idle: bool) -> list:
    account = make_raw_account(rng, rng.randint(1, 60), idle)
    if set(columns) & set(FEATURES[14:32]):
        format_bool = rng.choice([str, int, lambda value: f" {value} ".upper()])
        cells = account | {
            k: format_bool(v) if isinstance(v, bool) else v
            for k, v in encode_raw_account(account).items()
        }
        cells[rng.choice(columns)] = rng.choice(
            [*_INVALID_NUMBERS, *_NONSTANDARD_NUMBERS, "true", "4e12", "-1e30"]
        )
    else:
        cells = _corrupt_account(rng, account, as_text=True) | {
            "pay_1": rng.randint(-2, 4)
        }
    cells["remark"] = rng.choice(["", 'geprüft, "待查"', ",", '"', "N/A"])
    return [cells.pop(name, 99) for name in columns]


def _make_feature_splits(rng: random.Random) -> pa.Table:
    rows = []
    for i in range(420):
        account = make_raw_account(rng, i**3 - 500, idle=i % 3 == 0)
        split_name = "test" if i % 5 == 0 else "train"
        if split_name == "test" and i % 4 == 1:
            account["education"] = 4
        rows.append(
            {
                "id": account["id"],
                "split_name": split_name,
                "label": account[RAW_LABEL],
                **encode_raw_account(account),
            }
        )
    feature_types = {name: _ARROW_TYPES[dtype] for name, dtype in FEATURE_TYPES.items()}
    key_types = {"id": pa.int64(), "split_name": pa.string(), "label": pa.int32()}
    return pa.Table.from_pylist(rows, pa.schema(key_types | feature_types))


def _make_model_scores(rng: random.Random) -> pa.Table:
    score_generators = {
        1: lambda label: min(rng.random() + 0.2 * label, 1.0),
        2: lambda label: rng.choice([0.0, -0.0, 0.25, 0.5, 0.75 + 0.25 * label]),
        3: lambda label: 1 - rng.randint(0, 50 - 20 * label) * 2**-53,
        4: lambda label: 0.3,
        5: lambda label: None,
    }
    rows = []
    for score_id in range(900):
        run_id, label = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99]), int(
            rng.random() < 0.3
        )
        score = score_generators.get(run_id, score_generators[1])(label)
        row = {
            "score_id": score_id,
            "run_id": run_id,
            "id": rng.choice(
                [5, None, 123_456, *(rng.randrange(400) ** 2 - 20 for _ in range(3))]
            ),
            "scored_at": _START_TIME + timedelta(hours=rng.choice([0, 0, 1, 30, -500])),
            "label": {6: None, 7: 0, 8: 1}.get(
                run_id, rng.choice([label] * 12 + [None, 2])
            ),
            "prediction": rng.choice([int((score or 0) > 0.5)] * 12 + [None, 7]),
            "score": rng.choice([score] * 20 + [None, float("nan"), float("inf")]),
        }
        rows += [row] * rng.choice([1] * 8 + [2, 3])
    types = {
        "score_id": pa.int64(),
        "run_id": pa.int64(),
        "id": pa.int64(),
        "scored_at": pa.timestamp("us", "UTC"),
    }
    types.update(label=pa.int32(), prediction=pa.int32(), score=pa.float64())
    return pa.Table.from_pylist(rows, pa.schema(types))


def _make_model_runs() -> pa.Table:
    runs = [
        dict(run_id=i, model_kind=["tree", "knn"][i % 2], dataset="pca", smote=i > 4)
        for i in range(1, 10)
    ]
    return pa.Table.from_pylist(runs)


def _make_customers(rng: random.Random) -> pa.Table:
    segments = [
        "retail",
        "RETAIL",
        "retail ",
        "",
        None,
        "é",
        "é",
        "a.b",
        "`",
        "it's",
        "\\n",
        "${env:HOME}",
    ]
    columns = {
        "c_custkey": range(60),
        "c_nationkey": pa.array(
            [rng.choice([-1, 0, 2, 10, None]) for _ in range(60)], pa.int32()
        ),
        "c_mktsegment": segments * 5,
    }
    return pa.table(columns)
