"""The command line lists every named query."""

import contextlib
import io

from salesmart import jobs
from salesmart.__main__ import main


def test_list_names_every_query():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["--list"])
    listed = {line.split()[0] for line in out.getvalue().splitlines() if line.strip()}
    assert {"vip_customers", "write_fact_table", "stream_daily_sales", "merchant_daily_sales"} <= listed
    assert all(callable(getattr(jobs, name)) for name in listed)
