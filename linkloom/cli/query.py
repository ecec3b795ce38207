"""Commands for running predefined queries against a delivery archive."""

import inspect

from linkloom.cli.call import Call
from linkloom.cli.options import OUTPUT, command, positional, required
from linkloom.errors import SettingsError
from linkloom.queries import archive_queries
from linkloom.sources.files import require_new_folders
from linkloom.sources.tables import write_table


@command(
    positional("query", help="one of `list-queries`, such as yield_by_kind"),
    required("-a", "--archive", help="folder of the archive's tables"),
    OUTPUT,
)
def query(call: Call) -> dict:
    """Run a reporting, clustering, model or linking query on an archive and save the result."""
    queries = archive_queries()
    if call.options.query not in queries:
        raise SettingsError(f"unknown query {call.options.query!r}; see `list-queries`")
    require_new_folders(call.spark, call.options.output)
    result = queries[call.options.query](call.spark, call.options.archive)
    return {"rows": write_table(result, call.options.output).row_count}


@command()
def list_queries(_call: Call) -> dict:
    """List the queries available to `query`, with a short description of each."""
    return {
        name: inspect.getdoc(fn).splitlines()[0]
        for name, fn in archive_queries().items()
    }


COMMANDS = [query, list_queries]
