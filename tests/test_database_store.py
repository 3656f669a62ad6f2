"""What the database store sends, and in which order, recorded in place of a connection."""

from __future__ import annotations

import re
from unittest.mock import MagicMock

import pytest

from celltraffic.plans import provision
from celltraffic.sinks.tables import JdbcTableStore
from celltraffic.sources.jdbc import JdbcTarget


class RecordedStore(JdbcTableStore):
    """Keeps a log of writes and statements. Made up for the tests: no database is reached."""

    def __init__(self):
        super().__init__(None, JdbcTarget("jdbc:none", "user", "made-up"))
        self.log: list[str] = []

    def create(self, name, schema):
        self.log.append(f"create {name}")

    def read(self, name):
        return self.rows(name)

    def rows(self, columns: str = "id name"):
        df = MagicMock()
        df.columns = columns.split()
        df.select.return_value = df.distinct.return_value = df.exceptAll.return_value = df
        df.write.jdbc.side_effect = lambda url, table, mode, properties: self.log.append(f"{mode} {table}")
        return df

    def _transaction(self, statements, cleanup):
        self.log += ["begin", *statements, "commit", *cleanup]


def shape(log: list[str]) -> list[str]:
    return [re.sub(r"_stage_[0-9a-f]+", "_stage", line) for line in log]


def test_rows_are_staged_before_any_are_deleted():
    store = RecordedStore()
    store.overwrite(store.rows(), "users")
    assert shape(store.log) == ["create users", "overwrite users_stage", "begin", "DELETE FROM users",
                                'INSERT INTO users ("id", "name") SELECT "id", "name" FROM users_stage', "commit", "DROP TABLE users_stage"]


def test_merging_users_never_empties_their_table(monkeypatch):
    """The merged table is computed from the table that it replaces."""
    store = RecordedStore()
    monkeypatch.setattr(provision, "split_user_changes", lambda changes: (None, store.rows()))
    monkeypatch.setattr(provision, "merge_user_updates", lambda base, changes: store.rows())
    provision.merge_changes_into(store, None)
    users = provision.USERS_TABLE
    log = [line for line in shape(store.log) if re.search(rf"\b{users}(_stage)?\b", line)]
    assert not any(line == f"overwrite {users}" for line in log)
    assert log.index(f"overwrite {users}_stage") < log.index(f"DELETE FROM {users}")
    at = shape(store.log).index(f"DELETE FROM {users}")
    assert shape(store.log)[at - 1] == "begin" and shape(store.log)[at + 1].startswith(f"INSERT INTO {users}")


def test_files_replace_their_own_rows():
    store = RecordedStore()
    store.replace_files(store.rows("source_file value"), "readings", "source_file", store.rows("source_file"), ("day",))
    assert shape(store.log)[3:6] == ["begin", 'DELETE FROM readings WHERE "source_file" IN (SELECT "source_file" FROM readings_stage)',
                                     'DELETE FROM readings WHERE "source_file" IN (SELECT "source_file" FROM readings_files_stage)']


@pytest.mark.parametrize("name", ["overwrite", "append", "create", "read", "replace_hours", "replace_run", "replace_all_hours", "replace_batch", "replace_files"])
def test_both_stores_take_the_same_calls(name):
    import inspect

    from celltraffic.sinks.tables import ParquetTableStore
    ours, theirs = (list(inspect.signature(getattr(store, name)).parameters) for store in (JdbcTableStore, ParquetTableStore))
    assert ours == theirs
