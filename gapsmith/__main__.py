from gapsmith.cli import main

main()
