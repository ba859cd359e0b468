"""DuckDB SQL stating what a job returns, one file per job, used to test it."""

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``name``.sql in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
