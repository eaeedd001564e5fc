from cardlens.cli import main
from cardlens.jobs import get_module_jobs
from cardlens.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
