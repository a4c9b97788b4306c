"""What the queries return, stated a second time in plain SQL for DuckDB. The tests compare the two.

Each package keeps one file per query in its `sql` folder. In a file, `$name` stands for the text of
`name.sql`, which is another query or one of the building blocks in a `sql/parts` folder.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Complete SQL by query name. It reads the input tables as views of their own names."""
    queries = {file.stem: file for file in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}
    files = queries | {
        file.stem: file for file in _PACKAGE_DIR.glob("*/sql/parts/*.sql")
    }

    def expanded(name: str) -> str:
        template = Template(files[name].read_text(encoding="utf-8"))
        return template.substitute(
            {part: expanded(part) for part in template.get_identifiers()}
        )

    return {name: expanded(name) for name in queries}
