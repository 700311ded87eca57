"""Capture query plans for the intermediate tables that a job writes."""

import sys
import threading
from unittest import mock


def capture_write_plans(job, spark, data_dir) -> dict[str, str]:
    """Run a job and return the query plan of each table published from the main thread."""
    module, plans = sys.modules[job.__module__], {}
    original_publish = module.publish

    def explain_and_publish(session, out_dir, **tables):
        if threading.current_thread() is threading.main_thread():
            explain = session._jvm.PythonSQLUtils.explainString
            for name, df in tables.items():
                plans[name] = explain(df._jdf.queryExecution(), "formatted")
        return original_publish(session, out_dir, **tables)

    with mock.patch.object(module, "publish", explain_and_publish):
        job(spark, str(data_dir))
    return plans
