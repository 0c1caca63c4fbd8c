from __future__ import annotations

import pytest

from helpers import new_session


@pytest.fixture(scope="session")
def spark():
    session = new_session()
    yield session
    session.stop()
