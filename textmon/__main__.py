from textmon.cli import main

main()
