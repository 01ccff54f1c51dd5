WITH detail AS {{sector_detail}}
FROM {{worklist_of_detail}}
