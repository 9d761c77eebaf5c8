"""``python -m tonemill.llm``: command-line entry point for the curation queries."""

from tonemill.catalog import get_module_tasks
from tonemill.cli import main
from tonemill.llm import queries

if __name__ == "__main__":
    main(available=get_module_tasks(queries))
