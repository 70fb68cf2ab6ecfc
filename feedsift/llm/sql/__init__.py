"""Independent DuckDB SQL reference queries that the tests compare with selected plans."""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


NEAREST_VECTORS = _read_sql("nearest_vectors")
DEDUPLICATED_PASSAGES = _read_sql("deduplicated_passages")
