from radiocov.cli import main

main()
