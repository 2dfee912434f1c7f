import sys

from millspark.cli import find_package_jobs, main

if __name__ == "__main__":
    sys.exit(main(jobs=find_package_jobs("millspark.llm")))
