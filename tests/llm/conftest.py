import pytest

from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    return make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def docs(spark, rows):
    return documents(spark, rows)
