"""Builders for small test surveys. All households and amounts in the tests are synthetic."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthledger import schema
from hearthledger.schema import KEY, LEVEL_TABLES, TABLE_TYPES, level_table, level_types
from hearthledger.survey import Survey

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def key(number: int, **overrides) -> dict:
    """Build a rural household key. Both optional parts default to null, the most common case."""
    defaults = dict.fromkeys(KEY, 1) | {
        "sample_su_no": None,
        "sample_sub_division_no": None,
    }
    return defaults | {"sample_hhld_no": number} | overrides


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = [
        (column, ARROW_TYPES[data_type])
        for column, data_type in TABLE_TYPES[table_name].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


class SurveyBuilder:
    """Collects rows for any of the input tables; unspecified columns are null."""

    def __init__(self) -> None:
        self.rows = defaultdict(list)

    def add(self, level: int, household_key: dict, **values) -> None:
        defaults = {
            "survey_name": "TEST",
            "year": "2001",
            "level": level,
            "multiplier": 100,
        }
        self.rows[level_table(level)].append(defaults | household_key | values)

    def listed(self, household_key: dict, multiplier: int | None = 100) -> None:
        self.add(schema.HOUSEHOLDS, household_key, multiplier=multiplier)

    def spends(self, household_key: dict, *lines: tuple) -> None:
        """Add spend lines, each given as (questionnaire, section, item, value)."""
        for line in lines:
            columns = ("questionnaire_no", "section", "item_code", "value_in_rs")
            self.add(
                schema.SPEND, household_key, **dict(zip(columns, line, strict=True))
            )

    def visited(self, household_key: dict, *visits: tuple, **values) -> None:
        """Add visit records, each given as (questionnaire, household size)."""
        for questionnaire, size in visits:
            self.add(
                schema.VISITS,
                household_key,
                questionnaire_no=questionnaire,
                household_size=size,
                **values,
            )

    def complete(
        self, household_key: dict, *lines: tuple, size: int = 1, multiplier=100
    ) -> None:
        """Add a listed household with these spend lines and the same size at all three visits."""
        self.listed(household_key, multiplier)
        self.spends(household_key, *lines)
        self.visited(household_key, ("F", size), ("C", size), ("D", size))

    def revise(
        self,
        number: int,
        change_type: str | None,
        edited_at,
        household_key: dict,
        line,
        late=None,
    ):
        """Add a revision of a spend line, given as (questionnaire, section, item, value)."""
        columns = ("questionnaire_no", "section", "item_code", "value_in_rs")
        self.rows["spend_revisions"].append(
            {
                "survey_name": "TEST",
                "year": "2001",
                "level": schema.SPEND,
                "multiplier": 100,
            }
            | {
                "revision_id": number,
                "change_type": change_type,
                "edited_at": edited_at,
            }
            | {"received_at": edited_at + late if late else edited_at}
            | household_key
            | dict(zip(columns, line, strict=True))
        )

    def table(self, spark, name: str | int):
        name = LEVEL_TABLES.get(name, name)
        return spark.createDataFrame(build_arrow_table(name, self.rows[name]))

    def survey(self, spark) -> Survey:
        levels = (schema.HOUSEHOLDS, schema.SPEND, schema.VISITS)
        return Survey(*(self.table(spark, level) for level in levels))

    def describe_layouts(self) -> None:
        """Populate the layout table from each level's declared schema."""
        required_columns = {"survey_name", "year", "level", *KEY} - set(
            schema.OPTIONAL_KEY_PARTS
        )
        self.rows["level_layouts"] = [
            {
                "level": level,
                "column_no": position,
                "column_name": column,
                "data_type": data_type,
            }
            | {"is_required": column in required_columns}
            for level in schema.LEVELS
            for position, (column, data_type) in enumerate(
                level_types(level).items(), start=1
            )
        ]

    def raw_lines(self, level: int) -> list[str]:
        """Serialize a typed level to CSV lines, starting with the header."""
        columns = level_types(level)
        rows = (
            [row.get(name) for name in columns] for row in self.rows[level_table(level)]
        )
        header = ",".join(f"c{position}" for position in range(len(columns)))
        return [
            header,
            *(",".join("" if v is None else str(v) for v in row) for row in rows),
        ]

    def deliver(self, file_name: str, lines: list[str]) -> None:
        """Add a file to the archived delivery, treating its first line as the header."""
        file_rows = self.rows["survey_files"]
        line_rows = self.rows["survey_lines"]
        header = lines[0] if lines else None
        file_rows.append(
            {
                "file_id": len(file_rows) + 1,
                "file_name": file_name,
                "header_text": header,
            }
        )
        for text in lines[1:]:
            line_rows.append(
                {
                    "line_id": 3 * len(line_rows),
                    "file_id": len(file_rows),
                    "line_text": text,
                }
            )

    def deliver_levels(self, wave: "SurveyBuilder") -> None:
        """Add a CSV file to the delivery for each non-empty level of a survey wave."""
        for level in schema.LEVELS:
            if wave.rows[level_table(level)]:
                self.deliver(f"level_{level}.csv", wave.raw_lines(level))

    def write(self, data_dir: Path) -> str:
        """Write every table, including empty ones, to a survey directory as Parquet."""
        data_dir.mkdir(exist_ok=True)
        self.describe_layouts()
        for name in TABLE_TYPES:
            pq.write_table(
                build_arrow_table(name, self.rows[name]), data_dir / f"{name}.parquet"
            )
        return str(data_dir)
