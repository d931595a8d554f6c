-- uses: judged_downloads
SELECT file_name, reason FROM judged_downloads WHERE reason IS NOT NULL
