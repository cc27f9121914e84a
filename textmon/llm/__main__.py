from textmon.cli import main
from textmon.llm import queries

main(modules=[queries])
