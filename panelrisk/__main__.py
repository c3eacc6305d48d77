from panelrisk.cli import main

main()
