from arrears.llm.cli import main

main()
