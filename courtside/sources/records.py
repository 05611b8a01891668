"""Records of landed documents as JSON text, with whatever fields they have."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame

#: Result set of each entity, and the field that names it.
ENTITIES = {"player": ("PlayerStats", "PLAYER_NAME"), "team": ("TeamStats", "TEAM_NAME")}
LINES = "season string, game_date string, game_id string, entity string, position long, name string, fields long, record string"
BATCH_ROWS = 4096


def record_lines(docs: DataFrame) -> DataFrame:
    """One row per object in the result sets of each document, as one line of JSON text in ``record``.

    A record has all fields of its object, known or not, and ``_GAME_DATE``
    with the landed date. Numbers keep their digits, and of a repeated field
    the last value counts. ``position`` is the object's place in its array,
    from 1; ``fields`` counts the record's fields; ``name`` is null if missing
    or not text. A document that is not valid JSON gives one row whose
    ``entity`` and ``record`` are null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A number is read as this mark and its digits, and the quotes around both are taken off again.
        mark = uuid4().hex
        number = re.compile(f'"{mark}([^"]*)"')

        def refuse(constant: str) -> None:
            raise ValueError(f"{constant} is not JSON")

        def rows(season: str, game_date: str, game_id: str, body: str | None) -> Iterator[tuple]:
            keys = (season, game_date, game_id)
            try:
                value = json.loads(body or "", parse_float=mark.__add__, parse_int=mark.__add__, parse_constant=refuse)
            except (ValueError, RecursionError):
                yield (*keys, None, None, None, None, None)
                return
            for entity, (result_set, naming) in ENTITIES.items():
                found = value.get(result_set) if isinstance(value, dict) else None
                for position, record in enumerate(found if isinstance(found, list) else (), start=1):
                    if isinstance(record, dict):
                        record["_GAME_DATE"] = game_date
                        name = record.get(naming)
                        if isinstance(name, str) and not name.startswith(mark):
                            name = name.encode("utf-8", "replace").decode()  # half a surrogate pair is no character
                        else:
                            name = None
                        yield (*keys, entity, position, name, len(record), number.sub(r"\1", json.dumps(record)))

        held: list[tuple] = []
        for batch in batches:
            for document in zip(*(column.to_pylist() for column in batch.columns)):
                held += rows(*document)
                if len(held) >= BATCH_ROWS:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    kinds = {"position": pa.int64(), "fields": pa.int64()}
    names = [field.split()[0] for field in LINES.split(", ")]

    def packed(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*held))], names)

    return docs.select("season", "game_date", "game_id", "body").mapInArrow(run, LINES)
