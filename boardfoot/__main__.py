from boardfoot.cli import main

main()
