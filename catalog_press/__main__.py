from catalog_press.cli import main

main()
