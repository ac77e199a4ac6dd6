from sheetledger.cli import main

main()
