"""Shared pytest fixtures."""

from contextlib import contextmanager
from itertools import count

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import SimulatedCrash, local_session, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def crashing(monkeypatch):
    """Return a context manager that injects a crash into ``owner.name`` and asserts that the block fails with it.

    ``call`` selects which invocation crashes and defaults to the first.
    """

    @contextmanager
    def inject_crash(owner, name, call=1):
        original = getattr(owner, name)
        call_counter = count(1)

        def crash_on_nth_call(*args, **kwargs):
            if next(call_counter) == call:
                raise SimulatedCrash("made-up crash")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(owner, name, crash_on_nth_call)
            yield

    return inject_crash
